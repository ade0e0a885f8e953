"""SQL statements of what the reports return, for checking them with another engine.

Each report's statement is the ``.sql`` file of its name. What several statements share
is kept once, under ``parts``; a line ``-- include NAME`` stands for such a part.
"""

from __future__ import annotations

import re
from pathlib import Path

FOLDER = Path(__file__).parent


def names() -> list[str]:
    """The reports that have a statement."""
    return sorted(path.stem for path in FOLDER.glob("*.sql"))


def statement(name: str) -> str:
    """The whole statement of one report."""
    def part(line: re.Match) -> str:
        return (FOLDER / "parts" / f"{line[1]}.sql").read_text().rstrip() + line[2]

    return re.sub(r"(?m)^-- include (\w+)(,?)$", part, (FOLDER / f"{name}.sql").read_text())
