"""Ready-made jobs over a folder of raw tables: ``job(spark, data_dir) -> DataFrame``.

Each job reads the raw Parquet tables under ``data_dir`` (``train_transaction``,
``test_transaction``, ``train_identity``, ``test_identity``,
``sample_submission``) and returns its result lazily where it can.  Jobs that
also persist tables write under the session's checkpoint folder, one stable
sub-folder per job and input, in new versions (see ``txnrisk.sources.sinks``).

Reference SQL for a job, where a plain query can state its result, sits beside
the code as ``<job>.sql`` and runs on DuckDB over the same tables; the tests
compare both.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text stored beside the jobs for ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
