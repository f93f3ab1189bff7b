"""Estimate the lifetime value (LTV) of insurance leads before they convert, on Apache Spark.

The package is layered; each layer only imports the ones above it in this list.

* ``functions``: column expressions for names, dates, currency and commissions.
* ``operators``: generic DataFrame operations that stay distributed on skewed data.
* ``sources``: readers, writers and persisted tables.
* ``models``: fitting, scoring, evaluating and explaining boosted trees.
* ``plans``: batch jobs.
* ``streaming``: streaming jobs that update tables as files arrive.
* ``llm``: optional operators that prepare text corpora for language models.
"""

from leadvalue.session import build_session
from leadvalue.settings import Settings

__all__ = ["Settings", "build_session"]
__version__ = "0.1.0"
