"""Building all 24 tables into a warehouse folder, resumably.

Every table version is named with a signature of what it was built from: the
code version, the settings, the files of the raw tables it reads and the
signatures of the tables it reads. A build walks the tables in dependency order
and, unless asked to rebuild everything, keeps a table whose current complete
version carries the expected signature. So a build that stopped part-way resumes
where it stopped, a repeated build changes nothing, and a change to one input
(say the taxonomy seed) rebuilds exactly the tables that depend on it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlift.config import Settings
from marketlift.plans.models import MODEL_TABLES, Models
from marketlift.sources.raw import (
    read_raw_table,
    require_valid_raw_tables,
    table_path,
    validate_raw_tables,
)
from marketlift.sources.schemas import RAW_TABLES
from marketlift.sources.store import TableStore, checkpoint_root



def _code_version() -> str:
    """A digest of the source files that the tables are built with: changed code rebuilds them."""
    package, digest = Path(__file__).resolve().parents[1], hashlib.sha256()
    for folder in ("functions", "operators", "plans", "sources"):
        for file in sorted((package / folder).glob("*.py")):
            digest.update(file.read_bytes())
    return digest.hexdigest()


CODE_VERSION = _code_version()

_TAXONOMY = ("taxonomy_lookup_raw", "taxonomy_supplement")

# Direct inputs of each table: (raw tables, model tables).
TABLE_INPUTS: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "stg_taxonomy_lookup": (_TAXONOMY, ()),
    "stg_products": (("products_raw",), ("stg_taxonomy_lookup",)),
    "stg_retailers": (("retailers_raw",), ("stg_taxonomy_lookup",)),
    "stg_campaigns": (("marketing_campaigns_raw", "products_raw"), ("stg_taxonomy_lookup",)),
    "stg_marketing_performance": (("marketing_performance_raw",), ("stg_taxonomy_lookup",)),
    "stg_funnel_events": (("platform_funnel_events_raw",), ("stg_taxonomy_lookup",)),
    "stg_pos_weekly": (("retail_pos_weekly_raw", "products_raw", "retailers_raw"), ("stg_taxonomy_lookup",)),
    "stg_pos_baseline": (("pos_baseline_history_raw",), ()),
    "stg_promo_calendar": (("promo_calendar_raw", "retailers_raw"), ()),
    "stg_ai_taxonomy_suggestions": (("ai_taxonomy_suggestions_raw",), ()),
    "int_product_key_resolution": (
        ("marketing_campaigns_raw", "retail_pos_weekly_raw", "pos_baseline_history_raw"),
        ("stg_products",),
    ),
    "int_funnel_event_mapping": ((), ("stg_funnel_events",)),
    "int_date_spine": ((), ()),
    "dim_product": ((), ("stg_products",)),
    "dim_retailer": ((), ("stg_retailers",)),
    "dim_campaign": ((), ("stg_campaigns", "int_product_key_resolution")),
    "dim_date": ((), ("int_date_spine",)),
    "fct_marketing_performance": ((), ("stg_marketing_performance", "dim_campaign")),
    "fct_funnel_performance": ((), ("int_funnel_event_mapping", "dim_campaign")),
    "fct_pos_weekly": ((), ("stg_pos_weekly", "int_product_key_resolution", "stg_promo_calendar")),
    "fct_pos_baseline": ((), ("stg_pos_baseline", "int_product_key_resolution")),
    "fct_marketing_lift": ((), ("dim_campaign", "fct_pos_weekly", "fct_pos_baseline")),
    "rpt_marketing_effectiveness": (
        (),
        ("fct_pos_weekly", "fct_pos_baseline", "dim_campaign", "dim_product", "dim_retailer",
         "fct_marketing_performance", "fct_funnel_performance"),
    ),
    "mart_data_quality_summary": (
        (),
        ("stg_products", "stg_retailers", "stg_campaigns", "stg_marketing_performance",
         "stg_funnel_events", "stg_pos_weekly", "stg_pos_baseline", "stg_promo_calendar",
         "stg_ai_taxonomy_suggestions", "fct_marketing_lift"),
    ),
}

BUILD_RESULT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def _digest(*parts: str) -> str:
    return hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()


class RawSource:
    """Locations of the raw tables: one folder, optionally with some tables elsewhere."""

    def __init__(self, location: str, overrides: dict[str, str] | None = None, fmt: str = "parquet"):
        self.location = location
        self.overrides = dict(overrides or {})
        self.fmt = fmt

    def path(self, table: str) -> str:
        if table in self.overrides:
            return self.overrides[table]
        return table_path(self.location, table, self.fmt)

    def signature(self, fs, table: str) -> str:
        """What tells the rows of a table from those of another time."""
        return fs.file_signature(self.path(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table in self.overrides:
            from marketlift.sources.schemas import raw_schema

            return spark.read.schema(raw_schema(table)).format(self.fmt).load(self.overrides[table])
        return read_raw_table(spark, self.location, table, self.fmt)

    def read_all(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {t: self.read(spark, t) for t in RAW_TABLES}


def table_signatures(store: TableStore, source: RawSource, settings: Settings) -> dict[str, str]:
    raw_sig = {t: source.signature(store.fs, t) for t in RAW_TABLES}
    sigs: dict[str, str] = {}
    for table in MODEL_TABLES:
        raws, models = TABLE_INPUTS[table]
        sigs[table] = _digest(
            CODE_VERSION, repr(settings), table,
            *[f"{r}={raw_sig[r]}" for r in raws],
            *[f"{m}={sigs[m]}" for m in models],
        )
    return sigs


def dependency_levels(tables: tuple[str, ...] = MODEL_TABLES) -> list[list[str]]:
    """Tables grouped so that every table's model inputs lie in earlier groups."""
    level: dict[str, int] = {}
    for table in MODEL_TABLES:
        deps = TABLE_INPUTS[table][1]
        level[table] = 1 + max((level[d] for d in deps), default=-1)
    groups: dict[int, list[str]] = {}
    for table in MODEL_TABLES:
        if table in tables:
            groups.setdefault(level[table], []).append(table)
    return [groups[k] for k in sorted(groups)]


def with_inputs(tables: Iterable[str]) -> tuple[str, ...]:
    """The given tables and all that they are built from, in build order."""
    needed = set(tables)
    for table in reversed(MODEL_TABLES):
        if table in needed:
            needed.update(TABLE_INPUTS[table][1])
    return tuple(t for t in MODEL_TABLES if t in needed)


def build_models(
    spark: SparkSession,
    source: RawSource,
    warehouse: str,
    settings: Settings | None = None,
    rebuild_all: bool = False,
    tables: tuple[str, ...] = MODEL_TABLES,
    parallel: int = 4,
) -> tuple[dict[str, DataFrame], list[str]]:
    """Build (or keep) each table in ``tables`` in dependency order.

    Tables of one dependency level do not read each other, so up to ``parallel``
    of them are written at the same time (Spark runs jobs from several threads
    concurrently, which keeps a large cluster busy while small tables are
    written). Returns the published tables read back from the warehouse and the
    names of the tables written in this run. Raw tables are validated first; a
    failing validation stops the build before anything is written.
    """
    from concurrent.futures import ThreadPoolExecutor

    settings = settings or Settings()
    verdicts = validate_raw_tables(spark, source.location, source.fmt,
                                   tables=[t for t in RAW_TABLES if t not in source.overrides])
    require_valid_raw_tables(verdicts)
    store = TableStore(spark, warehouse)
    sigs = table_signatures(store, source, settings)
    m = Models(spark, source.read_all(spark), settings)
    published: dict[str, DataFrame] = {}
    written: list[str] = []

    def publish(table: str) -> tuple[str, DataFrame, bool]:
        current = None if rebuild_all else store.read(table, sigs[table])
        if current is not None:
            return table, current, False
        return table, store.write(table, m.table(table), sigs[table]), True

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for group in dependency_levels(tables):
            if "stg_taxonomy_lookup" in published:
                # Shared lookups are derived once, before tables that use them run concurrently.
                _ = (m.canon, m.primary_canon)
            for table, current, fresh in pool.map(publish, group):
                # Downstream tables read the published version, not a recomputation.
                m.__dict__[table] = current
                published[table] = current
                if fresh:
                    written.append(table)
    ordered = {t: published[t] for t in MODEL_TABLES if t in published}
    return ordered, [t for t in MODEL_TABLES if t in written]


def row_counts(spark: SparkSession, published: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of each published table, counted from storage."""
    rows = [(name, df.count()) for name, df in published.items()]
    return spark.createDataFrame(rows, BUILD_RESULT_SCHEMA)


def default_warehouse(spark: SparkSession, location: str) -> str:
    """A warehouse folder for one raw location, under the session's checkpoint directory."""
    return f"{checkpoint_root(spark)}/marketlift/warehouse-{_digest(location)[:12]}"


class Warehouse(TableStore):
    """The built tables of one raw location, shared by all analyses.

    A table is read while its inputs, settings and code are unchanged. One that is
    missing or outdated is written when an analysis needs it, for the next ones too.
    """

    def __init__(self, spark: SparkSession, location: str, settings: Settings | None = None):
        super().__init__(spark, default_warehouse(spark, location))
        self.signatures = table_signatures(self, RawSource(location), settings or Settings())

    def up_to_date(self, name: str) -> DataFrame | None:
        return self.read(name, self.signatures[name])

    def write(self, name: str, df: DataFrame, signature: str = "x") -> DataFrame:
        return super().write(name, df, self.signatures.get(name, signature))


def build_all_models(spark: SparkSession, location: str, warehouse: str | None = None,
                     settings: Settings | None = None) -> DataFrame:
    """Rebuild all 24 tables in full and report each table's row count read back."""
    published, _ = build_models(
        spark, RawSource(location), warehouse or default_warehouse(spark, location), settings,
        rebuild_all=True,
    )
    return row_counts(spark, published)


def resume_build(spark: SparkSession, source: RawSource, warehouse: str,
                 settings: Settings | None = None) -> DataFrame:
    """Finish a build: keep tables completed with current inputs, rebuild the rest."""
    published, _ = build_models(spark, source, warehouse, settings, rebuild_all=False)
    return row_counts(spark, published)
