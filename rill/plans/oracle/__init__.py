"""DuckDB SQL stating what each batch report returns, used to test the Spark jobs.

Each ``.sql`` file is named for the report it computes and is one statement
over views named like the stored tables.  Shared steps (parsing the access log
or the token lines) are common table expressions kept in ``_<name>.sql`` and
spliced in where a file says ``{{name}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def _expand(text: str) -> str:
    return re.sub(r"\{\{(\w+)\}\}", lambda m: _expand((_HERE / f"_{m.group(1)}.sql").read_text()).strip(), text)


def library_oracles() -> dict[str, str]:
    return {path.stem: _expand(path.read_text())
            for path in sorted(_HERE.glob("*.sql")) if not path.stem.startswith("_")}
