"""Batch ingestion of any number of sources, from raw files to published rolls.

Sources are not processed sequentially. All files are decoded once into a staging table. Sources of the
same kind then share one query plan per batch, with ``source_name`` as part of every key, so a failed
source is simply filtered out by a join. Each batch is recorded in the store's ledger after its rolls
are written, which allows an interrupted ingest to resume.
"""

import datetime
import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import concat_matching_names
from lotline.operators.gates import build_validation_report
from lotline.operators.joins import lookup_join
from lotline.parallel import get_shuffle_partitions, run_concurrently
from lotline.rolls.curation import ROLL_KINDS, Curation, RollKind
from lotline.rolls.deeds import DEFAULT_CUTOFF
from lotline.rolls.legends import build_default_code_lists, split_code_lists
from lotline.sinks.roll_store import PARTITION_COLUMNS, RollStore
from lotline.sources import deliveries
from lotline.workspace import materialize, scratch_folder

logger = logging.getLogger(__name__)

SOURCES_PER_BATCH = 10_000

_SCOPE = ("source_name",)
_UNKNOWN_KIND = "unknown"


def ingest(
    files: DataFrame,
    code_lists: DataFrame | None,
    store: RollStore,
    *,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    resume: bool = False,
    sources_per_batch: int = SOURCES_PER_BATCH,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Publish the sources in a file table and return the recorded outcome for each source.

    The status is ``unreadable``, ``bad_header``, ``invalid`` (failed validation) or ``written``. Each
    outcome includes the failure ``reason`` or the output ``path``. With ``resume``, sources that already
    have an outcome are skipped. ``stop_after_batches`` ends the run early; it can be resumed later.
    """
    spark = files.sparkSession
    store.compact_ledger()
    sources = _get_sources(files)
    previous_ledger = store.ledger()
    if resume:
        sources = sources.join(previous_ledger, "source_name", "left_anti")
    sources, batches = _assign_batches(sources, sources_per_batch)
    batches = batches[:stop_after_batches]
    if not batches:
        return store.outcomes()

    selected_sources = sources.filter(
        F.struct("slice", "kind") <= F.struct(*map(F.lit, batches[-1]))
    )
    lookups = (
        build_default_code_lists(spark)
        if code_lists is None
        else split_code_lists(code_lists)
    )

    def run_batch(batch: tuple[int, str]) -> None:
        slice_id, kind = batch
        lines = staged_df.filter((F.col("slice") == slice_id) & (F.col("kind") == kind))
        _Batch(lines, ROLL_KINDS.get(kind), store, previous_ledger).run(lookups, cutoff)

    with scratch_folder(spark, "ingest") as staging_dir:
        staged_df = deliveries.stage_lines(
            _read_source_lines(files, selected_sources), staging_dir, ["slice", "kind"]
        )
        run_concurrently(spark, run_batch, batches)
    return store.outcomes()


def summarize_stored_sources(store: RollStore) -> DataFrame:
    """Return each source's status, with row counts and total assessed value for written sources.

    Every source has its own file, however small, so the scan is coalesced to read many files per task.
    """
    stored_df = store.read(
        "county string, roll_year bigint, source_name string, "
        "total_assessed_value bigint, last_sale_price bigint, total_tax_rate_pct double"
    ).coalesce(get_shuffle_partitions(store.spark))
    metrics = {
        "n_rows": F.count("*"),
        "total_value": F.try_sum("total_assessed_value"),
        "rows_with_sale": F.count("last_sale_price"),
        "rows_with_rate": F.count("total_tax_rate_pct"),
    }
    totals = stored_df.groupBy(*PARTITION_COLUMNS).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    is_written = F.col("status") == "written"
    return (
        store.outcomes()
        .join(totals, list(PARTITION_COLUMNS), "left")
        .select(
            "source_name",
            "status",
            *[F.when(is_written, F.coalesce(c, F.lit(0))).alias(c) for c in metrics],
        )
    )


def _get_sources(files: DataFrame) -> DataFrame:
    """Return one row per source, with the kind and roll year of its first file in path order."""
    kind = F.min_by("source_kind", "file_path")
    return files.groupBy("source_name").agg(
        F.when(kind.isin(*ROLL_KINDS), kind).otherwise(_UNKNOWN_KIND).alias("kind"),
        F.min_by("roll_year", "file_path").alias("roll_year"),
    )


def _assign_batches(
    sources: DataFrame, sources_per_batch: int
) -> tuple[DataFrame, list[tuple[int, str]]]:
    """Partition sources into even slices and return them with the non-empty ``(slice, kind)`` batches."""
    sources = materialize(sources)
    counts_by_kind = dict(sources.groupBy("kind").count().collect())
    num_slices = math.ceil(max(counts_by_kind.values(), default=0) / sources_per_batch)
    if num_slices <= 1:
        return sources.withColumn("slice", F.lit(0)), [
            (0, kind) for kind in sorted(counts_by_kind)
        ]
    repartitioned_df = sources.repartitionByRange(num_slices, F.xxhash64("source_name"))
    sliced_df = materialize(
        repartitioned_df.withColumn("slice", F.spark_partition_id())
    )
    return sliced_df, sorted(sliced_df.select("slice", "kind").distinct().collect())


def _read_source_lines(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Read the sources' file lines. ``row_no`` is a (path, record number) struct, so files sort by path."""
    lines = deliveries.read_file_lines(
        lookup_join(files.drop("source_kind", "roll_year"), sources, _SCOPE, "inner")
    )
    return lines.withColumn("row_no", F.struct("file_path", "record_no"))


@dataclass(frozen=True)
class _Batch:
    """Staged lines for sources of one ``kind`` (None if unknown). ``earlier`` is the ledger of previous runs."""

    lines: DataFrame
    kind: RollKind | None
    store: RollStore
    earlier: DataFrame

    def run(self, lookups: dict[str, DataFrame], cutoff: datetime.date) -> None:
        if self.kind is None:
            outcomes = self._outcomes(
                self._file_faults().withColumn(
                    "unreadable", F.lit("unknown source kind")
                )
            )
        else:
            tables = {
                layout: deliveries.extract_staged_table(
                    self.lines, layout, [*_SCOPE, "roll_year", "row_no"]
                )
                for layout in (*self.kind.needs, *self.kind.may_have)
            }
            curation = self.kind.curate(lookups | tables, cutoff, _SCOPE)
            outcomes = self._outcomes(self._file_faults(), self._broken_rules(curation))
            self._write(curation, outcomes.filter("status = 'written'"))
        self.store.record(outcomes)
        for failure in outcomes.filter("reason IS NOT NULL").toLocalIterator():
            logger.warning(
                "%s: %s: %s", failure.source_name, failure.status, failure.reason
            )

    def _file_faults(self) -> DataFrame:
        """Return each source's ``unreadable`` and ``bad_header`` error messages, null if there is no error."""
        file_status = F.col("verdict")
        error_message = F.concat_ws(
            ": ", "file_path", file_status, F.coalesce("problem", "absent_columns")
        )
        required = self.kind.needs if self.kind else ()
        missing_layouts = concat_matching_names(
            {layout: ~F.bool_or(F.col("layout") == layout) for layout in required}
        )
        read_error = F.min(
            F.when(file_status.isin("unsupported", "unreadable"), error_message)
        )
        return (
            deliveries.select_staged_headers(self.lines)
            .groupBy("source_name", "roll_year")
            .agg(
                F.coalesce(
                    F.concat(F.lit("no file for "), missing_layouts), read_error
                ).alias("unreadable"),
                F.min(F.when(file_status != "ok", error_message)).alias("bad_header"),
            )
        )

    def _broken_rules(self, curation: Curation) -> DataFrame:
        """Return each source's failed validation rules in the ``invalid`` column."""
        headers = deliveries.select_staged_headers(self.lines)
        sources_by_dataset = {
            validator.dataset: headers.filter(F.col("layout") == layout)
            .select(*_SCOPE)
            .distinct()
            for layout, validator in curation.gates.items()
        }
        failed_rules = F.collect_list(
            F.when(~F.col("passed"), F.concat_ws(".", "dataset", "rule"))
        )
        return (
            build_validation_report(
                list(curation.gates.values()), _SCOPE, sources_by_dataset
            )
            .groupBy(*_SCOPE)
            .agg(
                F.when(
                    F.size(failed_rules) > 0,
                    F.array_join(F.sort_array(failed_rules), ", "),
                ).alias("invalid")
            )
        )

    def _outcomes(
        self, errors: DataFrame, failed_rules: DataFrame | None = None
    ) -> DataFrame:
        error_cols = ["unreadable", "bad_header"]
        if failed_rules is not None:
            errors, error_cols = errors.join(failed_rules, list(_SCOPE), "left"), [
                *error_cols,
                "invalid",
            ]
        status = F.coalesce(
            *[F.when(F.isnotnull(name), name) for name in error_cols], F.lit("written")
        )
        county = F.lit(self.kind and self.kind.county).cast("string")
        outcomes = errors.withColumns(
            {"county": county, "status": status, "reason": F.coalesce(*error_cols)}
        )
        return materialize(
            outcomes.withColumn(
                "path", F.when(F.isnull("reason"), self.store.path_column())
            )
        )

    def _write(self, curation: Curation, valid_sources: DataFrame) -> None:
        """Write the valid sources. A source that is now empty must still overwrite its existing partition."""
        existing = valid_sources.join(
            self.earlier.filter("status = 'written'"),
            list(PARTITION_COLUMNS),
            "left_semi",
        )
        source_names = valid_sources.select(*_SCOPE)
        rows, keys = (
            lookup_join(df, source_names, _SCOPE, "left_semi")
            for df in (curation.rows, curation.keys)
        )
        self.store.write(rows, existing.select(*PARTITION_COLUMNS).collect(), keys)
