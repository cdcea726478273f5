"""The README and the query catalogue stay in sync with the code."""

import inspect
import re
from pathlib import Path

from tiergate.cli import COMMANDS, discover_queries

ROOT = Path(__file__).parent.parent


def test_readme_lists_every_command_and_query():
    documented = set(
        re.findall(r"`([\w-]+)`", (ROOT / "README.md").read_text(encoding="utf-8"))
    )
    commands = {command.__name__.replace("_", "-") for command in COMMANDS}
    assert commands | discover_queries().keys() <= documented
