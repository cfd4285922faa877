"""Remove boilerplate lines by mining their templates with a fixed-depth parse tree, as in log parsing.

The tree groups lines by token count and then by leading tokens. Within a leaf, lines are similar if they match each
other or the leaf's consensus at enough positions. The remaining positions are variable fields, so
"Posted on Monday by Ann in the news section" and "Posted on Friday by Bob in the news section" share a template.
Unlike with a streaming log parser, the result does not depend on line order.

All steps are DataFrame aggregations and equi-joins. Frequent lines are counted before the shuffle, and only one example
per distinct masked line (a ``shape``) is tokenized. Texts are joined twice: to fetch examples and to drop lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.columns import let
from feedhouse.llm.components import connected_components
from feedhouse.llm.documents import SPACE, WORD, identity
from feedhouse.operators.joins import lookup_join
from feedhouse.session import stage, stage_with_metrics

WILDCARD = "<*>"
# Email addresses, URLs and tokens containing a digit are variable fields regardless of position.
VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"
# Minimum support for a token to be frequent at a position, as a count and a fraction of its leaf's distinct lines.
ESTABLISHED_LINES, ESTABLISHED_SHARE = 10, 0.2

_MASK_PREFILTER_PATTERN = r"[0-9@/\x09-\x0D]"


def _split_lines(text: Column | str = "text") -> Column:
    return F.split(text, "\n")


def _mask_variable_tokens(line: Column) -> Column:
    """Normalize whitespace and replace variable tokens with wildcards. Most lines need neither and take a fast path."""
    tokens = F.array_remove(F.split(line, SPACE), "")
    masked = F.transform(
        tokens,
        lambda token: F.when(token.rlike(VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(
            token
        ),
    )
    is_plain = ~(line.contains("  ") | line.rlike(_MASK_PREFILTER_PATTERN))
    return F.when(is_plain, F.trim(line)).otherwise(F.array_join(masked, " "))


def _parse_lines(texts: DataFrame, depth: int) -> DataFrame:
    """Return one row per non-blank line, with hashes of its parse tree ``leaf`` and its masked text (``shape``)."""
    lines = texts.select(
        "identity", F.posexplode(_split_lines()).alias("line_no", "line")
    ).filter(F.col("line").rlike(WORD))
    num_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    leaf = F.xxhash64(num_spaces, F.substring_index("line", " ", depth))
    return lines.withColumn("line", _mask_variable_tokens(F.col("line"))).select(
        "identity",
        "line_no",
        leaf.alias("leaf"),
        (num_spaces + 1).alias("length"),
        F.xxhash64("line").alias("shape"),
    )


def _fields(texts: DataFrame, shapes: DataFrame) -> DataFrame:
    """Explode each shape's example line into one row per token. ``field`` hashes the leaf, position and token."""
    example_refs = shapes.groupBy("example.identity").agg(
        F.collect_list(F.struct("example.line_no", "leaf", "shape")).alias("wanted")
    )
    example_lines = let(
        _split_lines(),
        lambda lines: F.transform(
            "wanted", lambda ref: ref.withField("line", lines[ref["line_no"]])
        ),
    )
    examples = stage(
        texts.join(example_refs, "identity").select(F.inline(example_lines)).distinct()
    )
    tokens = examples.select(
        "leaf",
        "shape",
        F.posexplode(F.split(_mask_variable_tokens(F.col("line")), " ")),
    )
    return tokens.select(
        "shape", "pos", F.xxhash64("leaf", "pos", "col").alias("field")
    )


def _sort_fields_by_frequency(fields: DataFrame, is_shared: Column) -> DataFrame:
    """Collect each shape's ``fields`` that satisfy the per-field aggregate predicate ``is_shared``, rarest first."""
    support = fields.groupBy("field").agg(
        F.count("*").alias("support"), is_shared.alias("is_shared")
    )
    shared = lookup_join(
        fields, stage(support.filter("is_shared").drop("is_shared")), ["field"]
    )
    sorted_fields = F.sort_array(F.collect_list(F.struct("support", "field", "pos")))
    return shared.groupBy(*fields.drop("field", "pos").columns).agg(
        sorted_fields.alias("fields")
    )


def _explode_fields(shapes: DataFrame) -> DataFrame:
    return shapes.select("*", F.inline("fields")).drop("fields", "support")


def _select_prefix_fields(shapes: DataFrame) -> DataFrame:
    """Select each shape's rarest fields for prefix filtering: shapes with ``needed`` common fields must share one."""
    prefix = F.slice("fields.field", 1, F.size("fields") - F.col("needed") + 1)
    return shapes.withColumn("field", F.explode(prefix)).drop("fields", "needed")


def _filter_similar_pairs(pairs: DataFrame, shapes: DataFrame) -> DataFrame:
    """Keep the (``shape``, ``other``) pairs whose field overlap meets both shapes' thresholds."""
    shape_fields = shapes.select(
        "shape", "needed", F.col("fields.field").alias("fields")
    )
    pairs = stage(pairs.select("shape", "other").filter("shape != other").distinct())
    joined = lookup_join(
        lookup_join(pairs, shape_fields, ["shape"]),
        shape_fields.toDF("other", "other_needed", "other_fields"),
        ["other"],
    )
    overlap = F.size(F.array_intersect("fields", "other_fields"))
    return joined.filter(overlap >= F.greatest("needed", "other_needed")).select(
        "shape", "other"
    )


def _find_consensus_fields(fields: DataFrame) -> DataFrame:
    """Return the most frequent shared field at each position of a leaf, skipping positions with a tie."""
    votes = (
        fields.groupBy("leaf", "pos", "field")
        .agg(F.count("*").alias("votes"))
        .filter("votes > 1")
    )
    untied = votes.groupBy("leaf", "pos", "votes").agg(
        F.when(F.count("*") == 1, F.min("field")).alias("field")
    )
    return (
        untied.groupBy("leaf", "pos")
        .agg(F.max_by("field", "votes").alias("field"))
        .select("field")
        .dropna()
    )


def _link_by_consensus(shapes: DataFrame) -> Iterator[DataFrame]:
    """Yield edges between shapes that match their leaf's consensus, repeating on unmatched shapes until none match."""
    while True:
        fields = _explode_fields(shapes)
        flagged = lookup_join(
            fields,
            stage(_find_consensus_fields(fields)).withColumn("agrees", F.lit(True)),
            ["field"],
            "left",
        )
        scored = stage(
            flagged.groupBy("leaf", "shape").agg(
                (F.count("agrees") >= F.min("needed")).alias("matches")
            )
        )
        leaves, metrics = stage_with_metrics(
            scored.groupBy("leaf").agg(
                F.min(F.when(F.col("matches"), F.col("shape"))).alias("other"),
                # The consensus of two shapes is their intersection, so pairwise comparison already covers that case.
                (F.bool_or("matches") & (F.count_if(~F.col("matches")) > 2)).alias(
                    "is_open"
                ),
            ),
            open=F.count_if("is_open"),
        )
        scored = lookup_join(scored, leaves, ["leaf"])
        yield scored.filter("matches").select("shape", "other")
        if not metrics["open"]:
            return
        shapes = stage(
            shapes.join(scored.filter("is_open AND NOT matches"), "shape", "left_semi")
        )


def _link_to_representatives(shapes: DataFrame) -> DataFrame:
    """Compare each shape with one representative per prefix field, linking large groups without an all-pairs join."""
    probes = _select_prefix_fields(shapes)
    representatives = stage(probes.groupBy("field").agg(F.min("shape").alias("other")))
    return _filter_similar_pairs(
        lookup_join(probes, representatives, ["field"]), shapes
    )


def _link_across_groups(components: DataFrame, shapes: DataFrame) -> DataFrame:
    """Find all pairs of similar shapes in different components, without generating pairs within a component."""
    with_roots = shapes.join(components, "shape", "left").withColumn(
        "root", F.coalesce("root", "shape")
    )
    cross_component = _sort_fields_by_frequency(
        _explode_fields(with_roots.drop("leaf")), F.min("root") != F.max("root")
    )
    candidates = stage(cross_component.filter("size(fields) >= needed"))
    probes = _select_prefix_fields(candidates).select("field", "root", "shape")
    other_probes = probes.toDF("field", "other_root", "other")
    component_matches = probes.join(
        other_probes.drop("other").distinct(), "field"
    ).filter("root < other_root")
    return _filter_similar_pairs(
        component_matches.join(other_probes, ["field", "other_root"]), candidates
    )


def _min_matching_fields(similarity: float, min_constants: int) -> Column:
    """Return a shape's required overlap. Short lines match by chance, so only frequent tokens waive ``min_constants``."""
    min_overlap = F.ceil(F.col("length") * similarity)
    min_support = F.greatest(
        F.col("shapes") * ESTABLISHED_SHARE, F.lit(ESTABLISHED_LINES)
    )
    num_frequent = F.size(
        F.filter("fields", lambda field: field["support"] >= min_support)
    )
    return F.when(num_frequent >= min_overlap, min_overlap).otherwise(
        F.greatest(min_overlap, F.lit(min_constants))
    )


def _assign_templates(
    fields: DataFrame, shapes: DataFrame, similarity: float, min_constants: int
) -> DataFrame:
    """Cluster similar shapes into connected components, using the smallest shape in each as its ``template``."""
    min_overlap = _min_matching_fields(similarity, min_constants)
    shape_fields = (
        _sort_fields_by_frequency(fields, F.count("*") > 1)
        .join(shapes, "shape")
        .withColumn("needed", min_overlap.cast("int"))
    )
    shape_fields = stage(shape_fields.select("leaf", "shape", "needed", "fields"))
    candidates = stage(shape_fields.filter("size(fields) >= needed"))
    # Shapes that cannot match still contribute to their leaf's consensus.
    consensus_shapes = stage(
        lookup_join(
            shape_fields,
            stage(candidates.select("leaf").distinct()),
            ["leaf"],
            "left_semi",
        )
    )
    edges = reduce(
        DataFrame.union,
        _link_by_consensus(consensus_shapes),
        _link_to_representatives(candidates),
    )
    components = connected_components(edges).toDF("shape", "root")
    return connected_components(
        components.union(_link_across_groups(components, candidates))
    ).toDF("shape", "template")


def drop_recurring_lines(
    documents: DataFrame,
    min_documents: int = 3,
    depth: int = 2,
    similarity: float = 0.6,
    min_constants: int = 5,
    keep_first: bool = False,
) -> DataFrame:
    """Remove every line whose template occurs in at least ``min_documents`` documents.

    Lines with the same token count and the same first ``depth`` tokens share a template if they match each other or
    their consensus in at least ``min_constants`` positions and a ``similarity`` fraction of all positions. Matches are
    transitive. The fraction alone is enough when the tokens are frequent across distinct lines, as in "Posted by
    Ann on Monday". Other short lines must match exactly, apart from whitespace, numbers, email addresses and URLs.

    Duplicate documents can lose all their lines, so either deduplicate documents first or set ``keep_first``, which
    retains each template in the document with the smallest id.

    Returns every row with its cleaned ``text``, original line count ``n_lines`` and zero-based ``dropped_lines``.
    Other columns are preserved unless they have these names. Blank lines are kept, and null text stays null with zero
    lines. Rows with the same id and text count as one document, and a line repeated within a document counts once.
    """
    if min_documents < 2 or depth < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "min_documents must be at least 2, depth at least 1 and similarity in (0, 1]"
        )
    texts = documents.select(identity(), F.struct("*").alias("row"))
    lines = stage(_parse_lines(texts.select("identity", "row.text"), depth))
    shapes = stage(
        lines.groupBy("leaf", "length", "shape", "identity")
        .agg(F.min("line_no").alias("line_no"))
        .groupBy("leaf", "length", "shape")
        .agg(
            F.count("*").alias("documents"),
            F.min(F.struct("identity", "line_no")).alias("example"),
        )
    )
    leaves = shapes.groupBy("leaf").agg(
        F.count("*").alias("shapes"), F.sum("documents").alias("in_leaf")
    )
    # A template cannot occur in more documents than its leaf, and single-shape leaves need no clustering.
    candidates = stage(
        lookup_join(
            shapes, stage(leaves.filter(F.col("in_leaf") >= min_documents)), ["leaf"]
        )
    )
    fields = _fields(
        texts.select("identity", "row.text"), candidates.filter("shapes > 1")
    )
    templates = candidates.join(
        _assign_templates(fields, candidates, similarity, min_constants),
        "shape",
        "left",
    ).select("shape", F.coalesce("template", "shape").alias("template"))
    matched = stage(
        lookup_join(lines.drop("leaf", "length"), stage(templates), ["shape"]).drop(
            "shape"
        )
    )
    template_stats = matched.groupBy("template").agg(
        F.count_distinct("identity").alias("documents"),
        F.min("identity").alias("first"),
    )
    lines_to_drop = (
        lookup_join(
            matched,
            stage(template_stats.filter(F.col("documents") >= min_documents)),
            ["template"],
        )
        .filter(F.lit(not keep_first) | (F.col("identity") != F.col("first")))
        .groupBy("identity")
        .agg(F.sort_array(F.collect_set("line_no")).alias("dropped"))
    )
    return _drop_marked_lines(texts.join(lines_to_drop, "identity", "left"))


def _drop_marked_lines(marked_docs: DataFrame) -> DataFrame:
    with_lines = marked_docs.select(
        "row",
        _split_lines("row.text").alias("lines"),
        F.coalesce("dropped", F.array()).alias("dropped"),
    )
    n_lines = F.coalesce(F.array_size("lines"), F.lit(0))
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), n_lines - 1), "dropped"),
        lambda i: F.get("lines", i),
    )
    row = (
        F.col("row")
        .withField(
            "text",
            F.when(F.size("dropped") > 0, F.array_join(retained_lines, "\n")).otherwise(
                F.col("row.text")
            ),
        )
        .withField("n_lines", n_lines)
        .withField("dropped_lines", F.col("dropped"))
    )
    return with_lines.select(row.alias("row")).select("row.*")
