"""Load the source catalog and rebuild one or all of its sources."""

import datetime
import logging
import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from importlib import resources
from pathlib import Path, PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.gates import ValidationError, validate_datasets
from lotline.parallel import run_concurrently
from lotline.rolls.curation import ROLL_KINDS, Curation, RollKind
from lotline.rolls.deeds import DEFAULT_CUTOFF
from lotline.rolls.legends import build_default_code_lists, split_code_lists
from lotline.sinks.roll_store import PartitionKey, RollStore
from lotline.sources.files import read_input
from lotline.sources.tables import filter_by_year, with_date_forms

logger = logging.getLogger(__name__)


class UnknownSourceError(LookupError):
    """Raised when the requested source is not in the catalog."""


@dataclass(frozen=True)
class Input:
    """Path, file format and reader options for a raw table."""

    path: str
    file_format: str
    options: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def parse(cls, entry: str | Mapping[str, object]) -> "Input":
        """Parse a catalog entry. The format defaults to the path's file extension."""
        options = {"path": entry} if isinstance(entry, str) else dict(entry)
        path = options.pop("path")
        return cls(
            path,
            options.pop("format", PurePosixPath(path).suffix.lstrip(".").lower()),
            options,
        )

    def location(self, source_root: str) -> str:
        """Resolve a relative path against ``source_root``. Absolute paths and URLs are returned unchanged."""
        is_absolute = re.match(r"/|[A-Za-z][A-Za-z0-9+.-]*:[/\\]", self.path)
        return self.path if is_absolute else f"{source_root.rstrip('/')}/{self.path}"


@dataclass(frozen=True)
class Source:
    """Configuration for one roll: its kind, year, inputs keyed by layout and sales cutoff date.

    ``date_forms`` lists Spark datetime patterns to accept in addition to the default formats.
    """

    name: str
    kind: RollKind
    roll_year: int
    inputs: Mapping[str, Input]
    cutoff: datetime.date = DEFAULT_CUTOFF
    date_forms: Sequence[str] = ()

    @property
    def place(self) -> PartitionKey:
        """The roll's partition key in the store."""
        return self.kind.county, self.roll_year, self.name


@dataclass(frozen=True)
class Publication:
    """Output path and row counts for a published source. Counts are computed from the stored data."""

    path: str
    rows_written: int
    rows_with_sale: int
    rows_with_rate: int


@dataclass(frozen=True)
class RunReport:
    """Results of a run, keyed by source name: publications in ``written`` and error messages in ``failed``."""

    output_root: str
    written: Mapping[str, Publication]
    failed: Mapping[str, str]

    @property
    def status_code(self) -> int:
        """200 if any source was written, else 500."""
        return 200 if self.written else 500

    def reply(self) -> dict:
        """Return the report as a JSON-serializable dict."""
        return {
            "status_code": self.status_code,
            "output_root": self.output_root,
            "written": [publication.path for publication in self.written.values()],
            "failed": dict(self.failed),
        }


def load_catalog(path: str | None = None) -> dict[str, Source]:
    """Load sources from a TOML catalog, keyed by name. Uses the packaged catalog if ``path`` is omitted."""
    catalog_file = Path(path) if path else resources.files(__package__) / "catalog.toml"
    sources = {}
    for entry in tomllib.loads(catalog_file.read_text(encoding="utf-8")).get(
        "source", []
    ):
        name, kind = entry["name"], entry["kind"]
        if name in sources:
            raise ValueError(f"source {name!r} is listed twice")
        if kind not in ROLL_KINDS:
            raise ValueError(
                f"source {name!r} is of unknown kind {kind!r}; known are {', '.join(ROLL_KINDS)}"
            )
        inputs = {
            layout: Input.parse(input_entry)
            for layout, input_entry in entry["inputs"].items()
        }
        settings = {
            setting: entry[setting]
            for setting in ("cutoff", "date_forms")
            if setting in entry
        }
        sources[name] = Source(
            name, ROLL_KINDS[kind], entry["roll_year"], inputs, **settings
        )
    return sources


def build_county_folder_source(
    name: str,
    roll_year: int,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    date_formats: Sequence[str] = (),
    multiline: bool = False,
) -> Source:
    """Build an assembled roll source from a folder of pipe-delimited files or subfolders prefixed by layout name."""
    kind = ROLL_KINDS["assembled"]
    inputs = {
        layout: Input(f"{layout}*", "pipe", {"multiline": multiline})
        for layout in kind.needs
    }
    return Source(name, kind, roll_year, inputs, cutoff, date_formats)


def curate(
    spark: SparkSession,
    source: Source,
    source_root: str,
    code_lists: DataFrame | None = None,
) -> Curation:
    """Read a source's inputs, validate their headers and build the roll's curation plan.

    Code lists that the source does not provide come from ``code_lists``, or from the built-in defaults if omitted.
    """

    def read_layout(layout: str) -> DataFrame:
        input_spec = source.inputs[layout]
        raw_df = read_input(
            spark,
            input_spec.location(source_root),
            layout,
            input_spec.file_format,
            **input_spec.options,
        )
        return with_date_forms(
            filter_by_year(raw_df, source.roll_year), layout, source.date_forms
        )

    inputs = dict(
        zip(source.inputs, run_concurrently(spark, read_layout, source.inputs))
    )
    code_lists = inputs.get("code_lists", code_lists)
    inputs = (
        build_default_code_lists(spark)
        if code_lists is None
        else split_code_lists(code_lists)
    ) | inputs
    if missing_layouts := [
        layout for layout in source.kind.needs if layout not in inputs
    ]:
        raise ValueError(
            f"source {source.name!r} has no input for {', '.join(missing_layouts)}"
        )
    return source.kind.curate(inputs, source.cutoff)


def publish(curation: Curation, source: Source, store: RollStore) -> Publication:
    """Validate a roll and overwrite its source's partition. Failed validation raises before anything is written."""
    validate_datasets(*curation.gates.values())
    roll_df, keys_df = (
        df.withColumn("source_name", F.lit(source.name))
        for df in (curation.rows, curation.keys)
    )
    store.write(roll_df, [source.place], keys_df)
    stored_df = store.read_source(
        source.place, "last_sale_price bigint, total_tax_rate_pct double"
    )
    counts = stored_df.agg(
        F.count("*"), F.count("last_sale_price"), F.count("total_tax_rate_pct")
    ).first()
    publication = Publication(store.path(*source.place), *counts)
    logger.info("%s: %s", source.name, publication)
    return publication


def publish_and_read(curation: Curation, source: Source, store: RollStore) -> DataFrame:
    """Publish a roll and read it back. If validation fails, log the error and return the unpublished rows."""
    try:
        publish(curation, source, store)
    except ValidationError as error:
        logger.error("%s: not published: %s", source.name, error)
        return curation.rows
    return store.read_source(source.place, curation.rows.schema)


def run_catalog(
    spark: SparkSession,
    source_root: str,
    output_root: str,
    source_name: str | None = None,
    catalog: Mapping[str, Source] | None = None,
) -> RunReport:
    """Rebuild all sources, or only ``source_name`` if given. Sources that fail are logged and skipped."""
    catalog = load_catalog() if catalog is None else catalog
    if source_name is not None and source_name not in catalog:
        raise UnknownSourceError(
            f"no source named {source_name!r}; the catalog has {', '.join(catalog)}"
        )
    store = RollStore(spark, output_root)

    def rebuild_source(name: str) -> Publication | str:
        try:
            return publish(
                curate(spark, catalog[name], source_root), catalog[name], store
            )
        except Exception as error:
            logger.error(
                "%s: skipped: %s",
                name,
                error,
                exc_info=not isinstance(error, ValueError),
            )
            return str(error)

    selected_names = list(catalog) if source_name is None else [source_name]
    results = dict(
        zip(selected_names, run_concurrently(spark, rebuild_source, selected_names))
    )
    failed = {
        name: result for name, result in results.items() if isinstance(result, str)
    }
    return RunReport(
        output_root,
        {name: results[name] for name in selected_names if name not in failed},
        failed,
    )
