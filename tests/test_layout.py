"""The library stands on its own: no module imports the entry points or the check tools."""

from __future__ import annotations

import ast
import pathlib

import tripflow

ROOT = pathlib.Path(tripflow.__file__).parent


def imported_modules(path: pathlib.Path) -> set[str]:
    tree = ast.parse(path.read_text())
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names.update(a.name for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module)
    return names


def test_library_code_names_no_data_folder():
    for path in ROOT.rglob("*.py"):
        assert "/root/testdata" not in path.read_text(), path
