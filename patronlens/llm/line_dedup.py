"""Remove boilerplate lines using a template parse tree like those used in log parsing.

Lines are tokenized on whitespace, and tokens containing a digit are treated as variables. The tree
has a fixed depth: it branches on token count and then on each leading token. Within a leaf, a
line's template keeps the remaining tokens that are most frequent at their position and treats the
others as variables. For example, "Thanks for subscribing to Maria today" and "Thanks for
subscribing to Chen today" share a template. The result is independent of line order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronlens.functions.expressions import literal
from patronlens.llm.frames import let, pack_record, unpack_record
from patronlens.operators.frames import derive, derive_once, project, aggregate_by
from patronlens.operators.joins import lookup_join
from patronlens.sources.folders import materialize

_WILDCARD = "<*>"
_DOCUMENT = "struct(doc_id, xxhash64(text) AS content)"
_LINE_BREAK = literal("\n")
_WHITE_SPACE = literal(r"[\x20\x09-\x0D]+")
_NEEDS_NORMALIZATION = literal(r"[0-9\x09-\x0D]")
_NUMERIC_TOKEN = literal("(?<![^ ])[^ 0-9]*+[0-9][^ ]*")


def drop_recurring_lines(
    docs: DataFrame, min_documents: int = 3, depth: int = 3, similarity: float = 0.5
) -> DataFrame:
    """Remove every line whose template occurs in at least ``min_documents`` distinct texts.

    ``depth`` is the number of leading tokens the tree branches on. ``similarity`` is the minimum
    fraction of the remaining tokens that a template keeps. If masking numbers would leave less than
    that fraction of a line's tokens, as in a table row, its numbers are not masked.

    Returns every row with all its columns, the cleaned ``text``, ``n_lines`` (before cleaning),
    ``n_dropped`` and ``dropped_lines`` (zero-based line numbers). Lines are split on line feeds.
    Blank lines are kept, and null text stays null and has no lines. Duplicate rows and other exact
    copies count as one text, so they do not cause each other's lines to be removed. Repeats within
    a text also count once. Empty input returns an empty result.
    """
    if min_documents < 2 or depth < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "Templates need two documents, a leading token and a share in (0, 1]"
        )
    all_lines = project(docs, "text", document=_DOCUMENT).selectExpr(
        "document", f"posexplode(split(text, {_LINE_BREAK})) AS (number, line)"
    )
    hashed_lines = materialize(
        _parse_lines(all_lines, depth, similarity).drop("line", "shape")
    )
    candidates = _filter_frequent_leaves(hashed_lines, min_documents)

    # Only hashes have been shuffled so far. The rest is a single query that reuses one shuffle of
    # the texts both to fetch the few lines that need tokenizing and to clean the documents.
    packed_docs = pack_record(docs, document=_DOCUMENT)
    templates = _derive_templates(
        _get_line_variants(candidates.filter("varied"), packed_docs), depth, similarity
    )
    line_templates = project(
        lookup_join(candidates, templates, "wording", "left"),
        "document",
        "number",
        template="struct(leaf, coalesce(constants, wording) AS constants)",
    )
    template_counts = aggregate_by(
        line_templates, ["template"], texts="count(DISTINCT document.content)"
    )
    recurring = lookup_join(
        line_templates, template_counts.filter(f"texts >= {min_documents}"), "template"
    )
    dropped = aggregate_by(
        recurring, ["document"], numbers="sort_array(collect_set(number))"
    )

    split_docs = derive(
        lookup_join(packed_docs, dropped, "document", "left"),
        lines=f"split(record.text, {_LINE_BREAK})",
        dropped_lines="coalesce(numbers, array())",
    )
    kept_lines_expr = (
        "transform(array_except(sequence(0, size(lines) - 1), numbers), i -> lines[i])"
    )
    cleaned = derive(
        split_docs,
        text=f"IF(numbers IS NULL, record.text, array_join({kept_lines_expr}, {_LINE_BREAK}))",
        n_lines="bigint(coalesce(array_size(lines), 0))",
        n_dropped="bigint(size(dropped_lines))",
    )
    return unpack_record(cleaned, "text", "n_lines", "n_dropped", "dropped_lines")


def _count_occurrences(substring: str, text: str) -> str:
    removed_bytes_expr = f"octet_length({text}) - octet_length(replace({text}, {literal(substring)}, ''))"
    return f"(({removed_bytes_expr}) DIV {len(substring)})"


def _parse_lines(lines: DataFrame, depth: int, similarity: float) -> DataFrame:
    """Drop blank lines; add the masked line (``shape``), its hash (``wording``) and its ``leaf``."""
    token_count_expr = f"({_count_occurrences(' ', 'spaced')} + 1)"
    can_mask_expr = f"{token_count_expr} - {_count_occurrences(_WILDCARD, 'masked')} >= {similarity} * {token_count_expr}"
    normalized_expr = let(
        "spaced",
        f"trim(regexp_replace(line, {_WHITE_SPACE}, ' '))",
        let(
            "masked",
            f"regexp_replace(spaced, {_NUMERIC_TOKEN}, '{_WILDCARD}')",
            f"IF({can_mask_expr}, masked, spaced)",
        ),
    )
    shape_expr = f"IF(line RLIKE {_NEEDS_NORMALIZATION} OR contains(line, '  '), {normalized_expr}, trim(line))"
    return derive(
        derive_once(lines, shape=shape_expr).filter("shape != ''"),
        leaf=f"xxhash64({_count_occurrences(' ', 'shape')}, substring_index(shape, ' ', {depth}))",
        wording="xxhash64(shape)",
    )


def _filter_frequent_leaves(lines: DataFrame, min_lines: int) -> DataFrame:
    """Keep lines in leaves of at least ``min_lines``, flagging multi-variant leaves as ``varied``."""
    leaf_stats = aggregate_by(
        lines, ["leaf"], uses="count(*)", varied="min(wording) != max(wording)"
    )
    return materialize(
        lookup_join(
            lines, leaf_stats.filter(f"uses >= {min_lines}").drop("uses"), "leaf"
        )
    )


def _get_line_variants(lines: DataFrame, packed_docs: DataFrame) -> DataFrame:
    """Fetch a representative ``line`` per ``wording``, with its distinct text count (``uses``)."""
    variants = aggregate_by(
        lines,
        ["wording"],
        uses="count(DISTINCT document.content)",
        place="min(struct(document, number))",
    ).select("place.*", "uses")
    lines_to_fetch = aggregate_by(
        variants, ["document"], wanted="collect_list(struct(number, uses))"
    )
    # Bind the whole record to prevent column pruning, which would require a separate shuffle.
    selected_lines_expr = let(
        "lines",
        let("whole", "record", f"split(whole.text, {_LINE_BREAK})"),
        "transform(wanted, each -> struct(lines[each.number] AS line, each.uses))",
    )
    matched_docs = lookup_join(packed_docs, materialize(lines_to_fetch), "document")
    return matched_docs.selectExpr(f"inline({selected_lines_expr})").distinct()


def _derive_templates(lines: DataFrame, depth: int, similarity: float) -> DataFrame:
    """Map each ``wording`` to ``constants``, a hash of its template's constant tokens."""
    tokens = _parse_lines(lines, depth, similarity).selectExpr(
        "leaf", "wording", "uses", "posexplode(split(shape, ' ')) AS (place, token)"
    )
    token_keys = project(
        tokens.filter(f"place >= {depth}"),
        "wording",
        "uses",
        cell="xxhash64(leaf, place, token)",
    )
    token_counts = lookup_join(
        token_keys, aggregate_by(token_keys, ["cell"], seen="sum(uses)"), "cell"
    )
    ranked = aggregate_by(
        token_counts,
        ["wording"],
        cells="sort_array(collect_list(struct(seen, cell)), false)",
    )
    min_count_expr = f"cells[int(ceil({similarity} * size(cells))) - 1].seen"
    return project(
        ranked,
        "wording",
        constants=f"xxhash64(filter(cells, c -> c.seen >= {min_count_expr}))",
    )
