"""Sample documents so that token shares meet targets on several columns at once.

Iterative proportional fitting scales the tokens of each cell (source, language
and topic together) until the totals of every column match its targets.  A
cell's scaled over its present tokens is how much more or less of it is wanted,
and gives the probability with which its documents are drawn, at most 1.

Only cells that occur are kept, as a table.  Each step sums it by one column and
joins the factors back, so a column may have any number of values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.llm.positions import free_names
from gridmill.operators.relational import bounded_broadcast
from gridmill.session import work_path

#: What kind of text a document is, told from its form; it stands in where a corpus has no topics.
TEXT_KIND = ("CASE WHEN contains(text, ' | ') THEN 'table' WHEN text RLIKE '[#*$%&]{3}' THEN 'markup' "
             "WHEN contains(text, '\\n') THEN 'article' ELSE 'passage' END")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _label(value: Column) -> Column:
    """A value as text that is never null, so that null is a value like others."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def fit_margins(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-4, rounds: int = 50) -> DataFrame:
    """Scale the ``tokens`` of ``cells`` until the sums by each column have the shares of its targets, as ``wanted``.

    ``targets`` has a table for each column: its values and their ``share``.  A cell
    never gets more than its ``most`` (null: no limit).  Every value has one factor,
    so cells below their limit keep their odds.  Values that have no tokens can't meet
    a share; it is spread over the others.  Ends when no cell moves by more than
    ``tolerance`` of the whole in a round.
    """
    columns = list(targets)
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    now = _stored(cells.filter("tokens > 0").withColumn("free", F.col("tokens") / max(total, 1)), "mix_cells")
    wanted = F.least("free", "most")
    reachable = {c: _stored(t.join(now.select(c).distinct(), c, "left_semi"), "mix_targets") for c, t in targets.items()}
    whole = {c: t.agg(F.sum("share")).first()[0] or 1 for c, t in reachable.items()}
    for _ in range(rounds if total else 0):
        now = now.withColumn("before", wanted)
        for c in columns:
            factor = now.groupBy(c).agg(F.sum(wanted).alias("sum")).join(reachable[c], c, "left").select(
                c, (F.coalesce("share", F.lit(0.0)) / whole[c] / F.col("sum")).alias("factor"))
            now = _stored(now.join(factor, c).withColumn("free", F.least(F.col("free") * F.col("factor"), F.lit(1e60)))
                          .filter("free > 0").select(*columns, "tokens", "most", "free", "before"), "mix_cells")
        if (now.agg(F.max(F.abs(wanted - F.col("before")))).first()[0] or 0) <= tolerance:
            break
    return now.select(*columns, "tokens", "most", wanted.alias("wanted"))


def whole_scale(cells: DataFrame, short: float = 0.01) -> float:
    """One over the largest number of tokens to draw for which cells lack at most a share ``short`` of what is ``wanted`` of them.

    The lack is counted in tokens, so a cell with few of them hardly matters, however much more of it is wanted.
    """
    scale = 0.0
    while True:  # Newton's steps on a convex, piecewise linear function: they only go up and end at the root
        row = cells.filter(F.col("wanted") > F.col("tokens") * scale).agg(F.sum("wanted"), F.sum("tokens")).first()
        after = (row[0] - short) / row[1] if row[1] else scale
        if after <= scale * (1 + 1e-9):
            return scale
        scale = after


def token_counts(documents: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``doc_id``, the named SQL expressions as text, and ``n_tokens``, the words of each whole text."""
    return documents.select("doc_id", *[F.expr(e).cast("string").alias(c) for c, e in columns.items()],
                            F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"\S+")), F.lit(0)).cast("long").alias("n_tokens"))


def flattened_targets(cells: DataFrame, columns: list[str], power: float = 0.9) -> dict[str, DataFrame]:
    """Targets that lift small values: each value's share of tokens to a ``power`` below one.  Null is a value of its own."""
    out = {}
    for column in columns:
        lifted = _stored(cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("lifted")), "mix_lifted")
        whole = lifted.agg(F.sum("lifted")).first()[0] or 1
        out[column] = lifted.select(column, (F.col("lifted") / whole).alias("share"))
    return out


def mix_chances(counted: DataFrame, columns: list[str], targets: dict[str, dict[str, float]] | None = None, power: float = 0.9) -> DataFrame:
    """The ``probability`` of each cell that occurs; its columns hold labels (see :func:`cell_labels`).

    As many tokens are drawn as the targets allow when cells may lack 1% of them in all.  Cells that
    have too few are kept whole, and the others make up for them.
    """
    spark = counted.sparkSession
    cells = _stored(counted.groupBy(*[c.alias(n) for n, c in cell_labels(columns, targets).items()])
                    .agg(F.sum("n_tokens").cast("double").alias("tokens")).withColumn("most", F.lit(None).cast("double")), "mix_cells")
    if targets is None:
        shares = flattened_targets(cells, columns, power)
    else:
        shares = {c: spark.createDataFrame([*((f"={v}", float(x)) for v, x in t.items()), ("", max(0.0, 1.0 - sum(t.values())))], f"`{c}` string, share double")
                  for c, t in targets.items()}
    wanted = fit_margins(cells, shares)
    scale = whole_scale(wanted)
    drawn = fit_margins(wanted.select(*columns, "tokens", (F.col("tokens") * scale).alias("most")), shares)
    chance = F.when(F.col("tokens") == 0, 1.0).otherwise(F.coalesce(F.least(F.col("wanted") / F.col("most"), F.lit(1.0)), F.lit(0.0)))
    return _stored(cells.select(*columns, "tokens").join(drawn.drop("tokens"), columns, "left").select(*columns, chance.alias("probability")), "mix_chances")


def cell_labels(columns: list[str] | dict[str, Column], targets: dict[str, dict[str, float]] | None = None) -> dict[str, Column]:
    """The label of a row's value in each column.  With given targets, values without one count as null."""
    read = columns if isinstance(columns, dict) else {c: F.col(c) for c in columns}
    return {c: _label(v if targets is None else F.when(v.isin(list(targets[c])), v)) for c, v in read.items()}


def with_chance(rows: DataFrame, labels: dict[str, Column], chances: DataFrame, name: str) -> DataFrame:
    """Add the probability of each row's cell as ``name``; the cells are broadcast if they measure small."""
    own = dict(zip(labels, free_names(rows, len(labels))))
    small = bounded_broadcast(chances.select(*[F.col(c).alias(own[c]) for c in labels], F.col("probability").alias(name)))
    return rows.withColumns({own[c]: label for c, label in labels.items()}).join(small, list(own.values())).drop(*own.values())


def draw(chance: Column, key: Column, seed: int = 17) -> Column:
    """True for a share ``chance`` of keys, the same ones on every run."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) < chance * (1 << 30)


def sample_mix(documents: DataFrame, columns: dict[str, str], targets: dict[str, dict[str, float]] | None = None,
               power: float = 0.9, seed: int = 17) -> DataFrame:
    """Decide for every document whether the mix takes it.

    ``columns`` names the marginals and the SQL expression of each over
    ``documents``; ``targets`` defaults to :func:`flattened_targets`.  Returns
    ``doc_id``, the columns, ``n_tokens``, ``probability`` and ``sampled``.  A null
    or empty text has no tokens and is drawn like others of its cell.  Rows that
    share an id share their draw if they share their cell; all null ids share one.
    """
    counted = _stored(token_counts(documents, columns), "token_counts")
    chances = mix_chances(counted, list(columns), targets, power)
    return (with_chance(counted, cell_labels(list(columns), targets), chances, "probability")
            .withColumn("sampled", draw(F.col("probability"), F.col("doc_id"), seed)))


def take_mix(documents: DataFrame, columns: dict[str, str], power: float = 0.9, seed: int = 17) -> DataFrame:
    """The rows of ``documents`` that :func:`sample_mix` takes with default targets, with their own columns only."""
    chances = mix_chances(_stored(token_counts(documents, columns), "token_counts"), list(columns), power=power)
    labels = cell_labels({c: F.expr(e).cast("string") for c, e in columns.items()})
    chance = free_names(documents, len(columns) + 1)[-1]
    return with_chance(documents, labels, chances, chance).filter(draw(F.col(chance), F.col("doc_id"), seed)).select(documents.columns)
