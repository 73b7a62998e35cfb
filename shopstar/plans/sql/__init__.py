"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the Spark jobs.

``star_from_feeds.sql`` derives the loaded star from the raw feeds; every other
file is one job's result over the star tables (or the feeds), named after the job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "star_from_feeds.sql")


def from_feeds(name: str) -> str:
    """The job's reference SQL over the raw feeds: the star derivation followed by the job's query."""
    body = reference_sql(name).strip().rstrip(";")
    return f"WITH {reference_sql('star_from_feeds').strip()},\nresult AS (\n{body}\n)\nSELECT * FROM result"
