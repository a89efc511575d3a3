"""Line deduplication by log template, based on He et al., "Drain" (2017), using only built-in Spark functions.

Each line is routed through a fixed-depth parse tree: first by token count, then by its leading tokens. Tokens
containing a digit, an @ or a URL are masked with the wildcard ``<*>`` throughout. Within a leaf, a line keeps
the tokens that recur at their position about as often as most of its tokens do, and the rest also become
wildcards. Using counts instead of incremental clustering makes the result independent of row order. Lines
whose template recurs across documents are dropped.

The tree is a grouping key, not an in-memory structure. Only lines in recurring leaves are tokenised, by the
task that processes their leaf; individual tokens are shuffled only when a leaf is too large for one task.
Every join against a count table is either broadcast after a size check or salted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.core.joins import join_lookup
from tallyhall.core.storage import materialize, scratch_folder
from tallyhall.functions.basics import evaluate_once
from tallyhall.llm.text import NON_SPACE, SPACE, document_key

WILDCARD = "<*>"

_VARIABLE_MARKER_PATTERN = r"[0-9@]|://"
_VARIABLE_TOKEN_PATTERN = (
    rf"(?<!{NON_SPACE}){NON_SPACE}*?(?:{_VARIABLE_MARKER_PATTERN}){NON_SPACE}*+"
)


@dataclass(frozen=True)
class TemplateTree:
    """Settings for parsing lines and detecting recurring templates.

    Blank and wildcard-only lines are ignored. At least a ``similarity`` fraction of a line's tokens must
    recur in its leaf. A template is recurring if it appears in at least ``min_documents`` distinct texts, so
    exact duplicates of a document count once. Templates of at most ``short_tokens`` tokens, such as "Yes.",
    are more likely to repeat by chance and must also meet the higher ``min_short_documents`` threshold. A leaf
    whose distinct lines exceed ``leaf_bytes`` is counted across multiple tasks, which does not change the result.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    short_tokens: int = 2
    min_documents: int = 5
    leaf_bytes: int = 8 << 20
    min_short_documents: int = 20


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return the lines to drop: ``document``, zero-based ``line_no``, ``template``, ``documents`` and ``is_first``.

    ``documents`` is the number of distinct texts containing the template, and ``is_first`` flags the lines of
    the document with the lowest id. Duplicate rows are reported once.
    """
    with scratch_folder(docs.sparkSession, "templates") as scratch_dir:
        return materialize(_find_recurring_lines(docs, tree, scratch_dir).distinct())


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove recurring lines from ``text`` and add the number removed as ``n_dropped_lines``.

    Text is split on line feeds; all other lines, including blank ones, are preserved in order. With
    ``keep_first``, the document with the lowest id for each template keeps its lines. Null text stays null,
    and text with every line removed becomes empty. Duplicate rows are retained but counted once, and a null id
    is treated like any other but sorts last. Other columns pass through, except an existing
    ``n_dropped_lines``, which is overwritten. Empty input returns no rows.
    """
    with scratch_folder(docs.sparkSession, "templates") as scratch_dir:
        lines = _find_recurring_lines(docs, tree, scratch_dir)
        lines = lines.filter("NOT is_first") if keep_first else lines
        dropped_lines = materialize(
            lines.groupBy("document").agg(F.collect_set("line_no").alias("dropped"))
        )
    rows = docs.select(document_key().alias("document"), F.struct("*").alias("row"))
    # Force a sort-merge join: this table grows with the corpus and compresses well, so its size on disk
    # could wrongly trigger a broadcast.
    rows = rows.join(dropped_lines.hint("merge"), "document", "left")
    rows = rows.withColumn(
        "lines",
        evaluate_once(F.when(F.isnotnull("dropped"), F.split("row.text", "\n"))),
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    row = F.col("row").withField("text", F.coalesce(cleaned_text, "row.text"))
    row = row.withField(
        "n_dropped_lines", F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long")
    )
    return rows.select(row.alias("row")).select("row.*")


def _find_recurring_lines(
    docs: DataFrame, tree: TemplateTree, scratch_dir: str
) -> DataFrame:
    doc_count = F.count_distinct("document.hash").alias("documents")
    is_recurring = F.col("documents") >= tree.min_documents
    line_key = ["document", "line_no"]

    lines = _parse_lines(docs, tree)
    leaves = materialize(
        lines.groupBy("leaf").agg(doc_count).filter(is_recurring).select("leaf"),
        f"{scratch_dir}/leaves",
    )
    lines = join_lookup(lines, leaves, "leaf", line_key, "semi").withColumn(
        "shape", _md5_digest("masked")
    )
    lines = materialize(lines, f"{scratch_dir}/lines")

    shapes = lines.groupBy("shape", "leaf", "masked").agg(doc_count)
    templates = _extract_templates(
        materialize(shapes, f"{scratch_dir}/shapes"), tree, scratch_dir
    )
    templates = materialize(
        templates.withColumn("template_id", _md5_digest("template")),
        f"{scratch_dir}/templates",
    )
    lines = join_lookup(lines.select("shape", *line_key), templates, "shape", line_key)

    template_counts = lines.groupBy("template_id", "is_short").agg(
        doc_count, F.min("document").alias("first")
    )
    passes_short_threshold = ~F.col("is_short") | (
        F.col("documents") >= tree.min_short_documents
    )
    recurring = template_counts.filter(is_recurring & passes_short_threshold).drop(
        "is_short"
    )
    lines = join_lookup(
        lines,
        materialize(recurring, f"{scratch_dir}/recurring"),
        "template_id",
        line_key,
    )
    return lines.select(
        *line_key,
        "template",
        "documents",
        (F.col("document") == F.col("first")).alias("is_first"),
    )


def _parse_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each non-blank line as space-separated ``masked`` tokens, with its tree path hashed as ``leaf``."""
    split_docs = docs.select(
        document_key().alias("document"), F.split("text", "\n").alias("lines")
    )
    lines = split_docs.select(
        "document", F.posexplode("lines").alias("line_no", "line")
    )
    line = F.col("line")
    # Fast path: most lines need neither regex replacement, which a cheap scan can detect.
    is_plain = ~(
        line.rlike(r"[0-9@\x09-\x0D]") | line.contains("://") | line.contains("  ")
    )
    masked_line = F.regexp_replace(
        F.regexp_replace(line, _VARIABLE_TOKEN_PATTERN, WILDCARD), f"{SPACE}+", " "
    )
    lines = lines.withColumn(
        "masked", evaluate_once(F.trim(F.when(is_plain, line).otherwise(masked_line)))
    )
    token_count = (
        F.octet_length("masked") - F.octet_length(F.replace("masked", F.lit(" "))) + 1
    )
    leaf = F.xxhash64(
        token_count, F.substring_index("masked", " ", tree.leading_tokens)
    )
    return lines.filter("masked != ''").select(
        "document", "line_no", "masked", leaf.alias("leaf")
    )


def _extract_templates(
    shapes: DataFrame, tree: TemplateTree, scratch_dir: str
) -> DataFrame:
    """Return the ``template`` of each distinct masked line that meets the similarity threshold in its leaf."""
    min_matches = F.greatest(
        F.ceil(F.col("length") * tree.similarity - 1e-9), F.lit(1)
    ).cast("int")
    similar = _find_frequent_fields(shapes, tree, scratch_dir).filter(
        F.size("fields") >= min_matches
    )
    similar = similar.withColumn(
        "typical", evaluate_once(F.element_at("fields", min_matches)["support"])
    )
    positions = F.filter(
        "fields", lambda field: 2 * field["support"] > F.col("typical")
    )["position"]
    similar = shapes.join(
        similar.select("shape", positions.alias("constants")).hint("merge"), "shape"
    )
    similar = similar.withColumn("tokens", evaluate_once(F.split("masked", " ")))

    constant_positions = F.col("constants")
    variable_positions = F.array_except(
        F.sequence(F.lit(0), F.size("tokens") - 1), constant_positions
    )
    token_structs = F.concat(
        F.transform(
            constant_positions,
            lambda position: _token_struct(position, F.col("tokens")[position]),
        ),
        F.transform(
            variable_positions,
            lambda position: _token_struct(position, F.lit(WILDCARD)),
        ),
    )
    templates = similar.select(
        "shape", evaluate_once(F.sort_array(token_structs)["token"]).alias("tokens")
    )
    valid_templates = templates.filter(
        F.exists("tokens", lambda token: token != WILDCARD)
    )
    is_short = F.size("tokens") <= tree.short_tokens
    return valid_templates.select(
        "shape",
        F.array_join("tokens", " ").alias("template"),
        is_short.alias("is_short"),
    )


def _find_frequent_fields(
    shapes: DataFrame, tree: TemplateTree, scratch_dir: str
) -> DataFrame:
    """Return each shape's ``length`` and frequent ``fields`` as (support, position), highest support first."""
    is_frequent = F.col("support") >= tree.min_documents
    sorted_fields = F.sort_array(
        F.collect_list(F.struct("support", "position")), asc=False
    ).alias("fields")
    leaf_sizes = shapes.groupBy("leaf").agg(
        F.sum(F.octet_length("masked")).alias("bytes")
    )
    skewed_leaves = materialize(
        leaf_sizes.filter(F.col("bytes") > tree.leaf_bytes).select("leaf"),
        f"{scratch_dir}/crowded",
    )

    # The window and final groupBy keys include the leaf, so both reuse this repartition without another shuffle.
    regular_fields = _explode_fields(
        join_lookup(shapes, skewed_leaves, "leaf", ["shape"], "anti").repartition(
            "leaf"
        )
    )
    regular_fields = regular_fields.withColumn(
        "support", F.sum("documents").over(Window.partitionBy("field", "leaf"))
    )
    frequent_fields = (
        regular_fields.filter(is_frequent)
        .groupBy("shape", "leaf", "length")
        .agg(sorted_fields)
    )
    if skewed_leaves.isEmpty():
        return frequent_fields

    skewed_fields = _explode_fields(
        join_lookup(shapes, skewed_leaves, "leaf", ["shape"], "semi")
    )
    support_counts = (
        skewed_fields.groupBy("field")
        .agg(F.sum("documents").alias("support"))
        .filter(is_frequent)
    )
    skewed_fields = join_lookup(
        skewed_fields,
        materialize(support_counts, f"{scratch_dir}/supports"),
        "field",
        ["shape"],
    )
    return frequent_fields.union(
        skewed_fields.groupBy("shape", "leaf", "length").agg(sorted_fields)
    )


def _explode_fields(shapes: DataFrame) -> DataFrame:
    """Return one row per token, where ``field`` is a hash of its leaf, position and text."""
    tokenised = shapes.withColumn("tokens", evaluate_once(F.split("masked", " ")))
    field_hashes = F.transform(
        "tokens", lambda token, position: F.xxhash64("leaf", position, token)
    )
    with_length = tokenised.withColumn("length", F.size("tokens"))
    return with_length.select(
        "shape",
        "leaf",
        "length",
        "documents",
        F.posexplode(field_hashes).alias("position", "field"),
    )


def _token_struct(position: Column, token: Column) -> Column:
    return F.struct(position.alias("position"), token.alias("token"))


def _md5_digest(col_name: str) -> Column:
    return F.unhex(F.md5(col_name))
