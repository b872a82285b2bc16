"""Plain SQL statements of what some jobs return, kept beside the jobs' code.

Each `<name>.sql` file states one job's result over the billing tables
registered as views under their own names, for checking the Spark job
against an independent formulation. A file whose second line is
`-- after: <part>` goes on where `<part>.part.sql` ends.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def statements() -> dict[str, str]:
    """{job name: SQL text} for every `.sql` file in the package that is not a part of others."""
    texts = {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}

    def whole(text: str) -> str:
        after = re.match(r"--.*\n-- after: (\w+)\n", text)
        return whole(texts[f"{after[1]}.part"]).rstrip("\n") + "\n" + text[after.end() :] if after else text

    return {name: whole(text) for name, text in texts.items() if not name.endswith(".part")}
