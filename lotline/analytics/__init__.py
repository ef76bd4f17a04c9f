"""Analytics on the cleaned assessment rolls. Each analysis takes DataFrames and returns a DataFrame.

``parcels`` is a cleaned secured roll deduplicated to the first row per parcel, and ``yearly_parcels`` is the
multi-year equivalent. Both include ``owner_party`` and ``mailing_address``.
"""
