"""Jobs that publish rolls to storage: from the catalog, from a table of source files, or one year at a time."""
