"""Dropping boilerplate lines, also where a date, a count or a name varies from page to page.

Lines are parsed with a fixed-depth tree, as in the log parser Drain (He et al., 2017): the first
level is the number of tokens and the next levels are the leading tokens. Drain merges the lines
of a leaf one by one. Here counts decide which fields are variable, so the order of the lines does
not matter and a leaf may be of any size. Only built-in functions are used.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    floor,
    get,
    length,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from flowlens.llm.frames import KeyedTable, Workspace, join_aggregate
from flowlens.runtime import broadcast_if_small, checkpoint

WILDCARD = "<*>"
# A token is variable if the constant tokens of its line are at least so many times as frequent.
CONTRAST = 2
# The distinct lines of a leaf meet in one task if they have no more characters than this.
LEAF_CHARS = 500_000

_TOKEN = r"\S+"


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = 5,
    depth: int = 2,
    max_variable_share: float = 0.5,
) -> DataFrame:
    """Remove from `text` each line whose template occurs in at least `min_documents` documents.

    Lines end at line feeds and tokens at ASCII white space. A token with a digit is variable,
    unless the line has no other. Of the others after the first `depth`, at most
    `max_variable_share` are. Copies of a document share all their lines, so remove those first.

    `n_lines` and `n_dropped` are added, in place of any columns of these names. Blank lines and the
    bytes of kept lines stay as they are. A null or empty text stays so and has no lines. Every row
    is kept, and rows with null or repeated ids are documents of their own.
    """
    keyed = KeyedTable.of(docs, "doc_id", "text")
    with Workspace(docs.sparkSession) as workspace:
        lines = _assign_line_templates(
            keyed, min_documents, depth, max_variable_share, workspace
        )
        recurring = _filter_by_document_frequency(lines, "template", min_documents)
        dropped = join_aggregate(lines, recurring, "template")
        dropped = checkpoint(
            dropped.groupBy("key").agg(collect_list("number").alias("dropped"))
        )
    text = col("row.text")
    lines = when(text != "", F.split(text, "\n")).otherwise(array())
    split = keyed.rows.join(dropped, "key", "left").select(
        "row", "dropped", lines.alias("lines")
    )
    kept = expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n])"
    )
    is_cut = col("dropped").isNotNull()
    row = (
        col("row")
        .withField("text", when(is_cut, array_join(kept, "\n")).otherwise(text))
        .withField("n_lines", size("lines").cast("bigint"))
        .withField(
            "n_dropped", when(is_cut, size("dropped")).otherwise(0).cast("bigint")
        )
    )
    return split.select(row.alias("row")).select("row.*")


def _assign_line_templates(
    docs: KeyedTable,
    min_documents: int,
    depth: int,
    max_variable_share: float,
    workspace: Workspace,
) -> DataFrame:
    """`key`, `number` and a digest of the `template` of each line whose leaf is common enough."""
    lines = _parse_lines(docs, depth)
    leaves = workspace.store(
        _filter_by_document_frequency(lines, "leaf", min_documents)
    )
    lines = workspace.store(
        lines.join(broadcast_if_small(leaves), "leaf").select(
            "key", "number", "leaf", "line", _digest(col("line")).alias("wording")
        )
    )
    wordings = lines.groupBy("leaf", "wording", "line").agg(
        count_distinct("key").alias("n")
    )
    small, large = _compute_token_support(workspace.store(wordings))
    template_of = partial(
        _extract_templates, depth=depth, max_variable_share=max_variable_share
    )
    templates = template_of(small).union(template_of(large))
    templated = join_aggregate(lines, templates, "wording")
    return workspace.store(templated.select("key", "number", "template"))


def _parse_lines(docs: KeyedTable, depth: int) -> DataFrame:
    """Each line that is not blank, with a hash of its path through the tree as `leaf`."""
    lines = docs.texts().select(
        "key", posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = lines.filter(col("line").rlike(_TOKEN)).withColumn(
        "tokens", _tokens("line")
    )
    leading = transform(F.slice("tokens", 1, depth), _mask_numeric_token)
    leaf = xxhash64(size("tokens"), leading).alias("leaf")
    return lines.select("key", "number", "line", leaf)


def _compute_token_support(wordings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tokens of the distinct lines, of small leaves and of large ones, with their `support`.

    That is how often the leaf's lines, each in `n` documents, have the token in the same place.
    The tokens of a small leaf never leave its task; those of a large one spread over the cluster.
    """

    def tokens(lines: DataFrame) -> DataFrame:
        split = lines.select("*", posexplode(_tokens("line")).alias("place", "token"))
        return split.withColumn("token", _mask_numeric_token(col("token"))).drop("line")

    cell = ["leaf", "place", "token"]
    support = F.sum("n")
    is_large = (F.sum(length("line")) > LEAF_CHARS).alias("is_large")
    leaves = wordings.groupBy("leaf").agg(is_large).filter("is_large")
    leaves = broadcast_if_small(checkpoint(leaves.select("leaf")))
    small = tokens(wordings.join(leaves, "leaf", "left_anti").repartition("leaf"))
    large = tokens(wordings.join(leaves, "leaf"))
    return (
        small.withColumn("support", support.over(Window.partitionBy(cell))),
        join_aggregate(large, large.groupBy(cell).agg(support.alias("support")), *cell),
    )


def _extract_templates(
    supported: DataFrame, depth: int, max_variable_share: float
) -> DataFrame:
    """A digest of the template of each distinct line.

    Tokens are compared with the least support that remains once the allowed share is set aside.
    """
    fields = sort_array(collect_list(struct("place", "token", "support"))).alias(
        "fields"
    )
    is_open = (col("place") >= depth) & (col("token") != WILDCARD)
    supports = sort_array(collect_list(when(is_open, col("support")))).alias("supports")
    has_words = bool_or(col("token") != WILDCARD).alias("has_words")
    level = get("supports", floor(size("supports") * max_variable_share).cast("int"))
    generalised = transform(
        "fields",
        lambda f: when(f.support * CONTRAST <= level, WILDCARD).otherwise(f.token),
    )
    template = when(col("has_words"), _digest(array_join(generalised, " ")))
    lines = supported.groupBy("leaf", "wording").agg(fields, supports, has_words)
    return lines.select("wording", coalesce(template, "wording").alias("template"))


def _filter_by_document_frequency(
    lines: DataFrame, column: str, min_documents: int
) -> DataFrame:
    counts = lines.groupBy(column).agg(count_distinct("key").alias("n"))
    return counts.filter(col("n") >= min_documents).select(column)


def _tokens(line: str) -> Column:
    return regexp_extract_all(line, lit(_TOKEN), 0)


def _mask_numeric_token(token: Column) -> Column:
    return when(token.rlike("[0-9]"), WILDCARD).otherwise(token)


def _digest(text: Column) -> Column:
    return unhex(md5(text))
