"""Sheet lineage jobs: from long mapping sheets to catalog, edges, traces and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import as_utc
from tidemark.operators import catalog as cat
from tidemark.operators import events as ev
from tidemark.operators import lineage as lin
from tidemark.operators import trace as tr
from tidemark.operators.sizing import large
from tidemark.session import run_folder, shared_root
from tidemark.sinks.delivery import OutboxTransport, deliver_events
from tidemark.sources.sheets import long_sheet_catalog as parse_long_sheets
from tidemark.sources.sheets import long_sheet_rows, sheet_texts, sheets_with_names
from tidemark.sources.tables import read_table, write_table

DEFAULT_EVENT_TIME = "2026-03-01T00:00:00Z"
DEFAULT_RUN_KEY = "sheet-lineage"
DEFAULT_PRODUCER = "urn:tidemark:sheet-lineage"


def _catalog(spark: SparkSession, data_dir: str, drop_repeats: bool = True) -> DataFrame:
    return parse_long_sheets(read_table(spark, data_dir, "sheet_rows"), drop_repeats)[0]


def _name_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows for jobs that only use one line per name (repeated rows need no de-duplication)."""
    return _catalog(spark, data_dir, drop_repeats=False)


def load_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read every sheet once, quarantine lines without a column name and write the catalog table."""
    folder = run_folder(spark, "sheet-catalog", out_dir)
    # The distinct lines are written once; catalog and quarantine are both taken from them.
    lines = write_table(read_table(spark, data_dir, "sheet_rows").distinct(), f"{folder}/lines")
    catalog, quarantine = parse_long_sheets(lines, drop_repeats=False)
    quarantine.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return write_table(catalog, f"{folder}/catalog")


def long_sheet_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return load_catalog(spark, data_dir, out_dir)


SHEET_KEYS = ["sheet_path", "loaded_at", "namespace", "dataset", "tier", "sheet_rec_type"]


def load_sheet_files(spark: SparkSession, path: str, sheets: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Load the long-sheet CSV files under ``path`` into one catalog table.

    ``sheets`` has one row per file: ``file`` (its URI) and the columns of
    ``SHEET_KEYS``, which every catalog row carries. Writes the files whose
    header lacks the column name to ``rejected_files``, lines without a column
    name to ``quarantine`` and the rest to ``catalog``, where empty cells and
    absent columns are null and ``ordinal`` is a line's place in its file.
    Files that ``sheets`` does not list are left alone; an empty folder of
    sheets gives an empty catalog.
    """
    folder = run_folder(spark, "sheet-files", out_dir)
    # Local files may be named with or without their scheme.
    file = lambda name: F.regexp_replace(name, "^file:/+", "/").alias("file")
    texts = sheet_texts(spark, path).select(file("sheet_path"), "content").join(large(sheets.select(file("file"), *SHEET_KEYS)), "file")
    # Opening many small files takes longer than all else, so each is read once.
    texts = write_table(texts, f"{folder}/texts")
    good, rejected = sheets_with_names(texts)
    rejected.select("file", *SHEET_KEYS).write.mode("overwrite").parquet(f"{folder}/rejected_files")
    lines = write_table(long_sheet_rows(good), f"{folder}/lines")
    filled = lambda name: F.nullif(F.col(name), F.lit(""))
    named = filled("column_name").isNotNull()
    lines.filter(~named).write.mode("overwrite").parquet(f"{folder}/quarantine")
    rec_type = F.when(F.col("tier") == "output", F.col("rec_type")).otherwise(F.col("sheet_rec_type")).cast("int")
    catalog = lines.filter(named).select(
        *SHEET_KEYS, F.col("line_no").alias("ordinal"), "column_name", filled("data_type").alias("data_type"), rec_type.alias("rec_type"),
        filled("mapping").alias("mapping"), filled("join_condition").alias("join_condition"), filled("details").alias("description"),
    )
    return write_table(catalog, f"{folder}/catalog")


def type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.type_labels(_catalog(spark, data_dir))


def column_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.column_descriptions(_name_lines(spark, data_dir))


def mapping_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.mapping_kinds(_catalog(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.last_line_per_name(_name_lines(spark, data_dir))


def join_condition_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.join_condition_fields(_lines(spark, data_dir)).drop("tier", "rec_type")


def intermediate_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    return lin.intermediate_routing(_lines(spark, data_dir)).select(
        "namespace", "dataset", "position", "column_name", "type_label"
    )


_IDENTITY_COLUMNS = ["namespace", "out_dataset", "out_column", "in_dataset", "in_column", "kind", "description"]


def staging_transposed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return lin.staging_transposed_edges(_lines(spark, data_dir)).select(*_IDENTITY_COLUMNS)


def intermediate_source_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return lin.intermediate_source_edges(_lines(spark, data_dir)).select(*_IDENTITY_COLUMNS)


def output_fan_in_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return lin.output_fan_in_edges(lin.intermediate_routing(_lines(spark, data_dir))).select(*_IDENTITY_COLUMNS)


def output_fan_out_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return lin.output_fan_out_edges(_lines(spark, data_dir)).select(*_IDENTITY_COLUMNS)


def composite_key_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return lin.composite_key_edges(_lines(spark, data_dir)).select(
        "namespace", "out_dataset", "out_column", "in_dataset", "in_column", "position", "kind", "description"
    )


def composite_key_edges_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    return lin.composite_key_edges_multi(_lines(spark, data_dir)).select(
        "namespace", "out_dataset", "out_column", "position", "in_dataset", "in_column", "kind", "description"
    )


def unbacked_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    routing = lin.intermediate_routing(lines)
    return lin.unbacked_columns(routing, lin.intermediate_source_edges(lines, routing))


def lineage_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misspelt source names of every pipeline, each with the upstream column that was probably meant."""
    lineage = SheetLineage(_name_lines(spark, data_dir), shared_edges=False)
    return lin.lineage_near_misses(lineage.lines, lineage.routing)


def derived_output_columns(spark: SparkSession, data_dir: str, rec_types=lin.DEFAULT_REC_TYPES) -> DataFrame:
    return lin.derived_output_columns(_lines(spark, data_dir), rec_types)


def column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return lin.column_diff(lines, lin.intermediate_routing(lines))


def sheet_sanity_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = _name_lines(spark, data_dir)
    return lin.sheet_sanity_warnings(catalog, lin.intermediate_routing(cat.last_line_per_name(catalog)))


class SheetLineage:
    """The lineage of all sheet pipelines, built once from a catalog and shared by the jobs.

    The per-name lines, the routing and the edges are each checkpointed to the
    shared checkpoint folder: every later operator reads them instead of
    re-planning the deduplication and the edge joins, and a lost executor
    does not force them to be recomputed.
    """

    def __init__(
        self, catalog: DataFrame, materialize: bool = True, edges_path: str | None = None, shared_edges: bool = True
    ):
        if materialize:
            shared_root(catalog.sparkSession)

        def keep(df: DataFrame) -> DataFrame:
            return df.checkpoint() if materialize else df

        self._keep = keep
        self.catalog = catalog
        self.lines = keep(cat.last_line_per_name(catalog))
        self.routing = keep(lin.intermediate_routing(self.lines))
        edges = lin.sheet_column_lineage(self.lines, self.routing)
        # A job that keeps an edges table writes it once and reads it back instead of checkpointing;
        # a job that reads the edges only once (shared_edges=False) does neither.
        if edges_path:
            self.edges = write_table(edges, edges_path)
        else:
            self.edges = keep(edges) if shared_edges else edges
        self._datasets = None
        self._job_io = None

    def datasets(self) -> DataFrame:
        if self._datasets is None:
            self._datasets = self._keep(lin.pipeline_datasets(self.lines, self.routing))
        return self._datasets

    def job_io(self, shared: bool = True) -> DataFrame:
        """Dataset-level job graph; checkpointed unless the caller reads it only once."""
        if self._job_io is None:
            io = lin.dataset_job_graph(self.lines, self.routing, self.edges, self.datasets())
            if not shared:
                return io
            self._job_io = self._keep(io)
        return self._job_io

    def source_edges(self) -> DataFrame:
        return lin.intermediate_source_edges(self.lines, self.routing)


def sheet_column_lineage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole sheet job: load and validate sheets, write the edges table and the unbacked-column report."""
    folder = run_folder(spark, "sheet-column-lineage", out_dir)
    catalog = load_catalog(spark, data_dir, folder)
    lineage = SheetLineage(catalog, edges_path=f"{folder}/edges")
    unbacked = lin.unbacked_columns(lineage.routing, lineage.source_edges())
    unbacked.write.mode("overwrite").parquet(f"{folder}/unbacked_columns")
    return lineage.edges


def dataset_job_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    lineage = SheetLineage(_name_lines(spark, data_dir))
    return lineage.job_io(shared=False).select("namespace", "job", "job_output", "direction", "dataset")


def _traced(spark: SparkSession, data_dir: str, max_depth: int | None):
    lineage = SheetLineage(_name_lines(spark, data_dir), shared_edges=False)
    return lineage, tr.upstream_trace(lineage.edges, max_depth)


def upstream_trace(spark: SparkSession, data_dir: str, max_depth: int | None = None) -> DataFrame:
    return _traced(spark, data_dir, max_depth)[1]


def downstream_impact(spark: SparkSession, data_dir: str, max_depth: int | None = None) -> DataFrame:
    return tr.downstream_impact(_traced(spark, data_dir, max_depth)[1])


def mapped_output_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    lineage, up = _traced(spark, data_dir, None)
    return tr.mapped_output_columns(up, lineage.datasets())


def orphan_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    lineage, up = _traced(spark, data_dir, None)
    return tr.orphan_staging_columns(lineage.lines, tr.downstream_impact(up), lineage.datasets())


def lineage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    lineage = SheetLineage(_name_lines(spark, data_dir))
    unbacked = lin.unbacked_columns(lineage.routing, lineage.source_edges())
    return lin.lineage_coverage(lineage.lines, lineage.edges, unbacked, lin.derived_output_columns(lineage.lines))


def type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    lineage = SheetLineage(_name_lines(spark, data_dir), shared_edges=False)
    return lin.type_drift(lineage.lines, lineage.routing, lineage.edges)


def schema_facets(spark: SparkSession, data_dir: str, producer: str = DEFAULT_PRODUCER) -> DataFrame:
    catalog = _catalog(spark, data_dir)
    lines = cat.last_line_per_name(catalog)
    return ev.schema_facets(catalog, lin.intermediate_routing(lines), producer, lines)


def column_lineage_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.column_lineage_facets(SheetLineage(_name_lines(spark, data_dir), shared_edges=False).edges)


def _format_event_time(event_time) -> str:
    return as_utc(event_time).strftime(ev.EVENT_TIME_FORMAT)


def build_run_events(lineage: SheetLineage, event_time, run_key: str, producer: str) -> DataFrame:
    """Run events of every job of every pipeline (with the job name kept for archiving)."""
    job_io = lineage.job_io()
    schemas = ev.schema_facets(lineage.catalog, lineage.routing, producer, lineage.lines)
    facets = ev.column_lineage_facets(lineage.edges)
    return ev.run_events(
        job_io, lin.job_sequence(job_io), schemas, facets, _format_event_time(event_time), run_key, producer
    )


_EVENT_COLUMNS = ["namespace", "job_output", "seq", "event_type", "event_time", "inputs", "outputs", "payload"]


def run_events(
    spark: SparkSession,
    data_dir: str,
    event_time=DEFAULT_EVENT_TIME,
    run_key: str = DEFAULT_RUN_KEY,
    producer: str = DEFAULT_PRODUCER,
) -> DataFrame:
    lineage = SheetLineage(_catalog(spark, data_dir))
    return build_run_events(lineage, event_time, run_key, producer).select(*_EVENT_COLUMNS)


def event_archive(
    spark: SparkSession,
    data_dir: str,
    event_time=DEFAULT_EVENT_TIME,
    run_key: str = DEFAULT_RUN_KEY,
    producer: str = DEFAULT_PRODUCER,
    out_dir: str | None = None,
) -> DataFrame:
    """Archive every pipeline's events as one JSON document (written as text, one per pipeline)."""
    folder = run_folder(spark, "event-archive", out_dir)
    events = build_run_events(SheetLineage(_catalog(spark, data_dir)), event_time, run_key, producer)
    archive = write_table(ev.event_archive(events), f"{folder}/archive_table")
    archive.select("document").write.mode("overwrite").text(f"{folder}/documents")
    return archive


def sheet_lineage_events(
    spark: SparkSession,
    data_dir: str,
    event_time=DEFAULT_EVENT_TIME,
    run_key: str = DEFAULT_RUN_KEY,
    producer: str = DEFAULT_PRODUCER,
    out_dir: str | None = None,
    transport=None,
) -> DataFrame:
    """Whole lineage job: sheets to catalog, edges, events; archive and deliver every event.

    Writes the catalog and quarantine, the edges table, the events, one
    archive document per pipeline and one delivery receipt per event.
    Returns the events.
    """
    folder = run_folder(spark, "sheet-lineage-events", out_dir)
    catalog = load_catalog(spark, data_dir, folder)
    lineage = SheetLineage(catalog, edges_path=f"{folder}/edges")
    events = write_table(build_run_events(lineage, event_time, run_key, producer), f"{folder}/events")
    ev.event_archive(events).select("document").write.mode("overwrite").text(f"{folder}/archive")
    transport = transport if transport is not None else OutboxTransport(f"{folder}/outbox")
    deliver_events(events, transport).write.mode("overwrite").parquet(f"{folder}/receipts")
    return events.select(*_EVENT_COLUMNS)


def lineage_event_receipts(
    spark: SparkSession,
    data_dir: str,
    event_time=DEFAULT_EVENT_TIME,
    run_key: str = DEFAULT_RUN_KEY,
    producer: str = DEFAULT_PRODUCER,
    out_dir: str | None = None,
    transport=None,
) -> DataFrame:
    """Delivery audit of the whole lineage job: one receipt per event (status, delivered, error), in order.

    Runs the job and reads back the receipts it wrote, so refused events
    (any status but 201) can be found and sent again.
    """
    folder = run_folder(spark, "lineage-event-receipts", out_dir)
    sheet_lineage_events(spark, data_dir, event_time, run_key, producer, folder, transport)
    return spark.read.parquet(f"{folder}/sheet-lineage-events/receipts")
