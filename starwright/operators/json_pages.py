"""Split JSON files of any size, each containing one array, into pages that are also arrays.

No task has to hold a whole file. Spark splits it at commas, and consecutive fragments form chunks.
A running total over small per-chunk summaries gives the nesting depth at the start of each chunk.
A page runs from one chunk's first comma between top-level elements to the next such boundary. The
file is a valid JSON array if and only if all its pages are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.json_syntax import depth_change, toggles_quote_state
from starwright.session import materialize, splits_of_at_most

# A scan task buffers all its fragments while aggregating them into chunks. Beyond 128 chunks Spark
# sorts the fragments, each with two copies of its file path, using many times the size of the text.
SCAN_BYTES_PER_TASK = 4 * 2**20


def _chunk_fragments(
    fragments: DataFrame, by: Sequence[str], chunk_size: int
) -> DataFrame:
    """Group ``fragments`` into chunks ordered by ``place``, with their quote and depth changes.

    Each chunk is stored as one ``text`` string, which is far smaller than an array of fragments.
    """
    numbered = fragments.selectExpr(
        *by,
        "_metadata.file_path AS file",
        "_metadata.file_size",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS row",
        "value",
    )
    # IDs follow file order only within a task, and each file block is read by a single task.
    chunk_key = F.expr(f"struct(block, row DIV {chunk_size} AS run) AS place")
    chunks = numbered.groupBy(*by, "file", "file_size", chunk_key).agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(row, value))).value, ',') AS text"
        ),
        F.expr("int(count(*)) AS fragment_count"),
    )
    return chunks.selectExpr(
        "*",
        "octet_length(text) + 1 AS bytes",
        f"int({toggles_quote_state('text')}) AS flips",
        f"array({depth_change('text', 'false')}, {depth_change('text', 'true')}) AS depth_changes",
    )


def _first_element_boundary() -> str:
    """Return SQL for an array with the index of the first fragment to start an element, if any."""
    next_state = f"""named_struct(
        'index', at.index + 1,
        'depth', at.depth + {depth_change("fragment", "at.in_string")},
        'in_string', at.in_string != {toggles_quote_state("fragment")})"""
    merge_lambda = (
        f"(at, fragment) -> if(at.depth = 1 AND NOT at.in_string, at, {next_state})"
    )
    boundary_index = f"aggregate(split(text, ','), struct(0 AS index, depth, in_string), {merge_lambda}).index"
    return f"array_remove(array({boundary_index}), fragment_count)"


def split_json_arrays(
    fragments: DataFrame, by: Sequence[str], commas_per_page: int
) -> DataFrame:
    """Build pages from a text scan with line separator ',', preserving the ``by`` columns.

    Returns each ``file`` with a zero-based ``page_no``, the page's ``body``, and the file's total
    ``pages``. Elements are never split, so a page may exceed ``commas_per_page``.
    """
    with splits_of_at_most(fragments.sparkSession, SCAN_BYTES_PER_TASK):
        chunks = materialize(_chunk_fragments(fragments, by, commas_per_page))
    running_window = "OVER (PARTITION BY file ORDER BY place)"
    file_window = "OVER (PARTITION BY file)"
    start_states = chunks.selectExpr(
        "* EXCEPT (text)", f"(sum(flips) {running_window} - flips) % 2 = 1 AS in_string"
    ).selectExpr(
        "file",
        "place",
        "in_string",
        f"sum(depth_changes[int(in_string)]) {running_window} - depth_changes[int(in_string)] AS depth",
        # The scan drops a comma at the very end of a file, so detect it from the file size.
        f"sum(bytes) {file_window} = file_size AS ends_in_comma",
    )
    with_state = chunks.join(start_states, ["file", "place"])
    with_boundaries = materialize(
        with_state.selectExpr("*", f"{_first_element_boundary()} AS cuts")
    )
    page_numbers = with_boundaries.selectExpr(
        "file",
        "place",
        f"sum(size(cuts)) {running_window} AS last_page",
        f"1 + sum(size(cuts)) {file_window} AS pages",
    )
    head = "if(get(cuts, 0) > 0, substring_index(text, ',', cuts[0]), NULL)"
    tail = "if(get(cuts, 0) > 0, substring_index(text, ',', cuts[0] - fragment_count), text)"
    parts = with_boundaries.join(page_numbers, ["file", "place"]).selectExpr(
        "*", f"stack(2, last_page - 1, {head}, last_page, {tail}) AS (page_no, part)"
    )
    page_text = "array_join(sort_array(collect_list(struct(place, part))).part, ',')"
    suffix = "if(page_no < pages - 1, ']', if(ends_in_comma, ',', ''))"
    return (
        parts.filter("part IS NOT NULL")
        .groupBy(*by, "file", "page_no", "pages", "ends_in_comma")
        .agg(F.expr(f"concat(if(page_no > 0, '[', ''), {page_text}, {suffix}) AS body"))
        .drop("ends_in_comma")
    )
