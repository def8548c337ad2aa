"""Tests that imports respect the module layering and that all commands, queries and input tables are documented."""

import ast
from pathlib import Path

import storetally
from storetally.cli import COMMANDS, named_queries
from storetally.inputs import TABLE_FIELDS

PACKAGE_DIR = Path(storetally.__file__).parent
LAYERS = """
    shared_sql columns bitmaps storage scaling gram_index markup inputs xlsx orders status_history sales products
    sales_summaries product_index ads analyses salvage competitors daily day_closing rerun_alerts customers corrections
    live_customers customer_index customer_analytics ingest landed reports briefing chat keyword_rules chat_replies
    open_questions streaming cli __main__ llm
""".split()


def document(relative_path: str) -> str:
    return (PACKAGE_DIR.parent / relative_path).read_text("utf-8")


def test_no_module_imports_from_higher_layer():
    for path in PACKAGE_DIR.rglob("*.py"):
        layer = Path(path.relative_to(PACKAGE_DIR).parts[0]).stem
        for node in ast.walk(ast.parse(path.read_text("utf-8"))):
            if isinstance(node, ast.ImportFrom) and node.module.startswith(
                "storetally."
            ):
                assert LAYERS.index(node.module.split(".")[1]) <= LAYERS.index(
                    layer
                ), f"{path} imports {node.module}"


def test_every_command_query_and_input_table_is_documented():
    assert [
        command.name
        for command in COMMANDS
        if f"`{command.name}`" not in document("README.md")
    ] == []
    assert [
        name
        for name in named_queries()
        if f"`{name}`" not in document("docs/queries.md")
    ] == []
    assert [
        name for name in TABLE_FIELDS if f"`{name}`" not in document("docs/tables.md")
    ] == []
