"""User-configurable job settings."""

from __future__ import annotations

import dataclasses
import datetime
from collections.abc import Mapping
from typing import Any

DEFAULT_EXPERIMENT = "default"

# Warehouse codes of the Medicare Advantage products.
PRODUCT_CODES = ("1048", "1019", "1020", "1052")

# Identifiers, PII and fields that are unavailable while a lead is still open.
UNWANTED_APPLICATION_COLUMNS = (
    "application_id",
    "policy_id",
    "owner_id",
    "parent_application_id",
    "lead_id",
    "owner_email",
    "owner_phone",
    "application_name",
    "first_name",
    "last_name",
    "bk_product_type",
    "carrier",
    "sk_referral_flag",
    "zcta_latitude",
    "zcta_longitude",
)

# Sales columns that leak post-sale information or duplicate other columns.
UNWANTED_SALES_COLUMNS = (
    "effective_year",
    "effective_month",
    "effective_date",
    "submitted_date",
    "duration_in_months",
    "latitude",
    "longitude",
    "carrier_hc",
    "contract_hc",
    "plan_hc",
    "type_hc",
)


@dataclasses.dataclass(frozen=True)
class Settings:
    """Settings shared by all jobs.

    Attributes:
        output_dir: Job output directory. If unset, each job uses a new directory in shared storage.
        table_paths: Path overrides by input table name. The default path is ``<data_dir>/<name>.parquet``.
        warehouse_tables: Input tables to read from a database, by name. Each requires a JDBC ``url`` and a
            ``table``, and may set ``split_by`` and the other attributes of ``sources.warehouse.Warehouse``.
        as_of: Reference date for age calculations.
        product_codes: Only applications for these products are in scope.
        rebuild_features: If false, jobs that need features read the feature table saved in ``output_dir``.
        refresh_since: If no feature table exists yet, a refresh first backfills it from rows before this date.
        strict_dates: Fail on an unparseable audit timestamp instead of flagging it.
        unite_tokens: For each token, columns whose names match it are coalesced into one column.
        placeholders: Sentinel values treated as missing when coalescing columns with fallback enabled.
        force_categorical: Columns whose names contain one of these are treated as categorical, even if numeric.
        unwanted_application_columns: Training table columns to exclude from the model input.
        unwanted_sales_columns: Sales columns to exclude from the model input.
        scaling: ``"standardize"`` or ``"min_max"`` to impute and scale the model input.
        scale_on_all_rows: Compute scaling statistics from both splits instead of the training split only.
        label_fill: Fill value for missing labels. If unset, unlabelled rows are excluded from the model input.
        test_share: Fraction of rows held out for the test split.
        seed: Random seed for splits, folds and hyperparameter search.
        model_path: Path to a saved model for scoring applications. If unset, scoring jobs fit their own.
        model_params: Hyperparameter overrides for any model a job fits, such as ``trees`` or ``depth``.
        search: Hyperparameter search overrides: ``trees``, ``depth``, ``learning_rates``, ``losses``,
            ``trials`` and ``at_once``.
        experiment: Experiment to log runs under. It is created on its first run.
        run_name: Name to log a training run under. Defaults to the model name.
        tags: Custom tags to log with each run.
    """

    output_dir: str | None = None
    table_paths: Mapping[str, str] = dataclasses.field(default_factory=dict)
    warehouse_tables: Mapping[str, Mapping[str, Any]] = dataclasses.field(
        default_factory=dict, repr=False
    )
    as_of: datetime.date = datetime.date(2022, 7, 25)
    product_codes: tuple[str, ...] = PRODUCT_CODES
    rebuild_features: bool = True
    refresh_since: datetime.date = datetime.date(2021, 11, 15)
    strict_dates: bool = False
    unite_tokens: tuple[str, ...] = ("zip", "state", "city", "gender")
    placeholders: tuple[str, ...] = ("NONE", "N/A")
    force_categorical: tuple[str, ...] = ("zip",)
    unwanted_application_columns: tuple[str, ...] = UNWANTED_APPLICATION_COLUMNS
    unwanted_sales_columns: tuple[str, ...] = UNWANTED_SALES_COLUMNS
    scaling: str | None = None
    scale_on_all_rows: bool = False
    label_fill: float | None = None
    test_share: float = 0.2
    seed: int = 42
    model_path: str | None = None
    model_params: Mapping[str, Any] = dataclasses.field(default_factory=dict)
    search: Mapping[str, Any] = dataclasses.field(default_factory=dict)
    experiment: str = DEFAULT_EXPERIMENT
    run_name: str | None = None
    tags: Mapping[str, str] = dataclasses.field(default_factory=dict)

    def __post_init__(self) -> None:
        if not 0 <= self.test_share <= 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, not {self.test_share}."
            )

    def replace(self, **overrides: Any) -> Settings:
        """Return a copy with ``overrides`` applied. Unknown setting names raise ``ValueError``."""
        unknown_keys = sorted(
            overrides.keys() - {field.name for field in dataclasses.fields(self)}
        )
        if unknown_keys:
            raise ValueError(f"Unknown settings: {', '.join(unknown_keys)}.")
        tuple_overrides = {
            name: _to_string_tuple(value)
            for name, value in overrides.items()
            if isinstance(getattr(self, name), tuple)
        }
        return dataclasses.replace(self, **(overrides | tuple_overrides))


def _to_string_tuple(value: object) -> tuple[str, ...]:
    """Coerce a setting to a tuple of strings, wrapping scalars and converting numeric codes."""
    return tuple(map(str, value if isinstance(value, (list, tuple)) else [value]))


DEFAULTS = Settings()
