"""Reference SQL that states the result of some reports, used to test them.

Each ``<name>.sql`` file is plain SQL over the store's tables, registered as views
under their own names; ``reference_sql(name)`` returns its text.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
