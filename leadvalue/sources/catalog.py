"""Catalog of the jobs' input tables."""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadvalue.operators.columns import require_columns
from leadvalue.session import run_concurrently
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import schemas
from leadvalue.sources.loader import load_table
from leadvalue.sources.warehouse import extract_table
from leadvalue.storage import join_path

Reader = Callable[[str, StructType], DataFrame]


class _LazyTable:
    """Descriptor that loads a table on first access and memoizes it on the ``Sources`` instance."""

    def __init__(self, schema: StructType) -> None:
        self.schema = schema

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, sources: Sources | None, owner: type) -> DataFrame | _LazyTable:
        if sources is None:
            return self
        return vars(sources).setdefault(self.name, sources.read(self.name, self.schema))


class Sources:
    """Lazily loaded input tables, each validated against its declared schema."""

    applications = _LazyTable(schemas.APPLICATIONS)
    policy_versions = _LazyTable(schemas.POLICY_VERSIONS)
    call_records = _LazyTable(schemas.CALL_RECORDS)
    leads = _LazyTable(schemas.LEADS)
    lead_audits = _LazyTable(schemas.LEAD_AUDITS)
    bureau_events = _LazyTable(schemas.BUREAU_EVENTS)
    ltv_labels = _LazyTable(schemas.LTV_LABELS)
    synthetic_sales = _LazyTable(schemas.SYNTHETIC_SALES)
    dim_codes = _LazyTable(schemas.DIM_CODES)
    zcta_stats = _LazyTable(schemas.ZCTA_STATS)
    zip_crosswalk = _LazyTable(schemas.ZIP_CROSSWALK)
    commission_rates = _LazyTable(schemas.COMMISSION_RATES)

    def __init__(self, spark: SparkSession, read: Reader) -> None:
        self.spark = spark
        self.read = read

    @classmethod
    def declared(cls) -> dict[str, StructType]:
        """Return the schema of every input table, keyed by table name."""
        return {
            name: table.schema
            for name, table in vars(cls).items()
            if isinstance(table, _LazyTable)
        }

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> Sources:
        """Read each table from ``<data_dir>/<name>.parquet``, or from its path or warehouse table in ``settings``."""
        cls._check_names({**settings.table_paths, **settings.warehouse_tables})

        def read_table(name: str, schema: StructType) -> DataFrame:
            if name in settings.warehouse_tables:
                return schemas.conform(
                    extract_table(spark, **settings.warehouse_tables[name]),
                    schema,
                    name,
                )
            path = settings.table_paths.get(name) or join_path(
                data_dir, f"{name}.parquet"
            )
            df = load_table(spark, path, schema)
            require_columns(df, schema.names, path)
            return df

        return cls(spark, read_table)

    def replace(self, **overrides: DataFrame) -> Sources:
        """Return a copy with the given tables overridden, e.g. by a warehouse extract or a stream."""
        self._check_names(overrides)

        def read_table(name: str, schema: StructType) -> DataFrame:
            return (
                schemas.conform(overrides[name], schema, name)
                if name in overrides
                else getattr(self, name)
            )

        return Sources(self.spark, read_table)

    def open(self, *names: str) -> None:
        """Load tables concurrently, since each load blocks on file listing and schema discovery."""
        loaders = [
            functools.partial(getattr, self, name)
            for name in names
            if name not in vars(self)
        ]
        run_concurrently(self.spark, loaders)

    def dimension(self, name: str) -> DataFrame:
        """Return the ``dim_codes`` rows for the given dimension."""
        return self.dim_codes.filter(F.col("dimension") == name)

    @classmethod
    def _check_names(cls, tables: Mapping[str, object]) -> None:
        unknown = sorted(tables.keys() - cls.declared().keys())
        if unknown:
            raise ValueError(f"Unknown input tables: {', '.join(unknown)}.")
