"""Batch jobs, grouped by subject area.

Each module has two kinds of function:

* *Builders*, mostly named ``build_...``, take tables and return a lazy DataFrame. They can be composed freely.
* *Jobs* take ``(spark, data_dir, settings)``, read the input tables, write any persistent outputs to
  ``settings.output_dir`` and return their result.

Where a result can be specified exactly, a ``.sql`` file next to the job defines it; see ``definitions``.
"""
