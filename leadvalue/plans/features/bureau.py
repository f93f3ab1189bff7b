"""Consumer bureau features: scores and demographics per person, keyed by phone and name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadvalue.functions.numbers import parse_decimal
from leadvalue.functions.text import zip5
from leadvalue.operators.collapse import first_non_null
from leadvalue.operators.columns import (
    apply_sql_template,
    prefix_columns,
    select_columns,
)
from leadvalue.operators.joins import semi_join, prefilter
from leadvalue.plans.families import BUREAU
from leadvalue.plans.features.applications import build_application_features
from leadvalue.settings import DEFAULTS, Settings
from leadvalue.sources import Sources, Workspace
from leadvalue.sources.schemas import BUREAU_MEASURES
from leadvalue.storage import store_lookup

# Join keys, mapping each applicant column to its bureau column.
IDENTITY = {
    "owner_phone": "tu_phone_number",
    "first_name": "tu_first_name",
    "last_name": "tu_last_name",
}

# The scores come as a JSON array of [name, version, score] arrays.
_SCORE_PATHS = {"contact_score": "[0][2]", "credit_score": "[1][2]"}

# The feed's key columns for a person, and the value columns kept for each person.
PERSON = [name.removeprefix(BUREAU) for name in IDENTITY.values()]
VALUES = [
    "zip",
    "city",
    "state",
    *_SCORE_PATHS,
    *BUREAU_MEASURES,
    "demo_occupation_first",
]


def lowercase_names(df: DataFrame) -> DataFrame:
    """Lowercase first and last names; applicants and the bureau capitalize them differently."""
    return df.withColumns(apply_sql_template(["first_name", "last_name"], "lower({0})"))


def extract_scores(events: DataFrame) -> DataFrame:
    """Replace the ``scores`` JSON string with two score columns, each null unless numeric (quoted or unquoted).

    Spark's parser ignores trailing content after a complete value. To detect malformed JSON, the string is wrapped
    in an array ending in a sentinel, which appears at the expected index only if the whole string is well formed.
    The sentinel is a hash of the string, so the input cannot spoof it.
    """
    with_sentinel = events.withColumn("_marker", F.xxhash64("scores").cast("string"))
    parsed = with_sentinel.withColumn(
        "scores", F.expr("try_parse_json('[' || scores || ',' || _marker || ']')")
    )
    is_valid_json = F.try_variant_get("scores", "$[1]", "string") == F.col("_marker")
    raw_scores = {
        name: F.try_variant_get("scores", f"$[0]{path}", "string")
        for name, path in _SCORE_PATHS.items()
    }
    numeric_scores = {
        name: parse_decimal(F.when(F.col("_is_whole"), F.col(name)))
        for name in _SCORE_PATHS
    }
    with_scores = parsed.withColumns(
        {"_is_whole": is_valid_json, **raw_scores}
    ).withColumns(numeric_scores)
    return with_scores.drop("scores", "_marker", "_is_whole")


def clean_events(events: DataFrame) -> DataFrame:
    """Lowercase names, extract scores and truncate ZIP codes to five digits."""
    return extract_scores(lowercase_names(events)).withColumn("zip", zip5(F.col("zip")))


def collapse_identities(events: DataFrame) -> DataFrame:
    """Return the first non-null value of each score and demographic per person. Also supports streaming input."""
    cleaned = select_columns(clean_events(events), [*PERSON, "bureau_id", *VALUES])
    return prefix_columns(first_non_null(cleaned, PERSON, ["bureau_id"]), BUREAU)


def build_bureau_features(
    sources: Sources, applications: DataFrame | None = None
) -> DataFrame:
    """Build one row per person in the bureau feed, limited to candidate matches for ``applications`` if given.

    A candidate's phone, first name and last name each occur in some application, though not necessarily the same
    one. The feed is prefiltered by phone during the scan, three semi joins run on the keys alone, and only matching
    events are parsed and aggregated. ``applications`` is read for each join, so pass a materialized table.
    """
    if applications is None:
        return collapse_identities(sources.bureau_events)
    events = lowercase_names(
        prefilter(sources.bureau_events, applications, {"phone_number": "owner_phone"})
    )
    candidate_keys = events.select(*PERSON).distinct()
    for bureau_col, applicant_col in zip(PERSON, IDENTITY):
        candidate_keys = semi_join(
            candidate_keys, lowercase_names(applications), {bureau_col: applicant_col}
        )
    return collapse_identities(semi_join(events, candidate_keys, PERSON))


def bureau_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the bureau feed to one row of scores and demographics per candidate match, and save the result."""
    sources = Sources.from_folder(spark, data_dir, settings)
    applicants = store_lookup(
        build_application_features(sources, settings).select(*IDENTITY)
    )
    features = build_bureau_features(sources, applicants)
    return Workspace.for_job(spark, "bureau_features", settings).save(
        "bureau_features", features
    )
