"""Building HTML from columns. The functions that return text give templates for :func:`~.columns.render`."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    floor,
    lit,
    when,
)

from storetally.columns import collect_in_order, blank_to_null, render

STYLE = (
    "body{font:15px/1.6 sans-serif;color:#222;max-width:60rem;margin:2rem auto;padding:0 1rem}"
    "table{border-collapse:collapse;width:100%}"
    "th,td{border-bottom:1px solid #ccc;padding:.3rem .6rem;text-align:right}"
    "th:first-child,td:first-child{text-align:left}"
)
HTML_HEADER = (
    '<!DOCTYPE html><html lang="ko"><head><meta charset="utf-8"><title>{title}</title>'
    "<style>{style}</style></head><body><h1>{title}</h1>"
)
HTML_FOOTER = "</body></html>"


def render_table_row(cells: Iterable[str], tag: str = "td") -> str:
    """One row of a table."""
    return "<tr>" + "".join(f"<{tag}>{cell}</{tag}>" for cell in cells) + "</tr>"


def table(title: str, headings: Iterable[str], rows: str) -> str:
    """A titled table around rows that are already HTML."""
    return f"<h2>{title}</h2><table>{render_table_row(headings, 'th')}{rows}</table>"


def render_metrics_table(title: str, cells: Mapping[str, str]) -> str:
    """A titled table with one value under each heading."""
    return table(title, cells, render_table_row(cells.values()))


def page_filename(stem: Column, page: Column) -> Column:
    """The file name of a document's page: ``stem.html`` for the first, then ``stem_2.html`` and so on."""
    return concat(
        concat_ws("_", stem, when(page > 1, page.cast("string"))), lit(".html")
    )


def next_page_link(stem: Column, page: Column, pages: Column) -> Column:
    """A link to the following page, or null on the last one."""
    return when(
        page < pages,
        render(
            '<p><a href="{file}">다음 쪽</a></p>', file=page_filename(stem, page + 1)
        ),
    )


def document(title: Column, *parts: Column | str) -> Column:
    """A whole page from its parts, leaving out the null ones. The title must already be escaped."""
    return concat_ws(
        "\n",
        render(HTML_HEADER, title=title, style=lit(STYLE)),
        *parts,
        lit(HTML_FOOTER),
    )


# --- Cutting long lists into numbered pages ---------------------------------------------------------------------------

ENTRIES_PER_PAGE = 2_000


def paginate(
    sections: Mapping[str, tuple[DataFrame, Column]], key: str, entries_per_page: int
) -> DataFrame:
    """Cut each key's entries into pages. A section is given as rows with a ``rank``, and the HTML of one row.

    For each section a ``page`` has the number of its entries in ``<section>`` and their HTML in ``<section>_html``.
    All sections meet in one shuffle by key and page, so a long document is spread over many tasks.
    """
    page = (floor((col("rank") - 1) / entries_per_page) + 1).cast("int").alias("page")
    parts = (
        ranked.select(key, page, "rank", entry.alias(name))
        for name, (ranked, entry) in sections.items()
    )
    entries = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    return (
        entries.repartition(key, "page")
        .groupBy(key, "page")
        .agg(
            *(count(name).alias(name) for name in sections),
            *(
                blank_to_null(array_join(collect_in_order(name, "rank"), "\n")).alias(
                    f"{name}_html"
                )
                for name in sections
            ),
        )
    )
