"""Left joins that build the wide per-sample table (``atb_tables``).

The wide table is ``assembly`` left-joined to ``assembly_stats``, ``checkm2``,
``run`` and ``sylph`` on ``sample_accession``. Nothing is deduplicated first, so a
sample with several runs and several species hits yields the product of its
matching rows. Keys match exactly and a NULL key matches a NULL key.

Column naming follows the collection's established layout: the key appears
once; the first join renames a clashing column on both sides (``_x``/``_y``);
later joins keep the accumulated name and suffix the incoming column with the
table name (``run_accession_sylph``). Clashes are detected ignoring case,
because Spark resolves column names that way.

Scale: a key can hold few rows in every table and still make most of the wide
rows, as their number is a product. So the rows per key are counted first, in one
aggregate over the key columns. A key that makes more than an average shuffle
partition's worth of wide rows is heavy: it gets buckets in proportion, and its
rows are divided over them on every side of the join. One partitioning by key and
bucket then serves the whole chain, and each table is shuffled once (its heavy rows
once more, to store repeated rows as one row with a count).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genomeframe.functions.columns import col, require_column
from genomeframe.session import kept
from genomeframe.sources.schemas import KEY

# Buckets for each partition's worth of rows, so that hashing spreads them evenly.
BUCKETS_PER_PARTITION = 4

_KEY = "__key"
_HEAVY = "__heavy_key"
_COPIES = "__copies"
_BUCKET = "__bucket"
_CHUNK = "__chunk"
_PLACE = ["__key_text", "__key_is_null", _BUCKET]


def plan_column_names(left_columns: Sequence[str], right_columns: Sequence[str],
                      left_key: str, right_key: str, suffixes: tuple[str, str]
                      ) -> tuple[list[str], list[str], list[str]]:
    """Output names of a suffixed join: (new left names, right non-key columns,
    their new names). Clashes are found ignoring case; a name that would still
    appear twice raises."""
    left_suffix, right_suffix = suffixes
    right_cols = [c for c in right_columns if c != right_key]
    left_lower = {c.lower() for c in left_columns if c != left_key}
    clashes = {c.lower() for c in right_cols} & left_lower
    if clashes and not (left_suffix or right_suffix):
        raise ValueError(f"columns {sorted(clashes)} clash and no suffix was given")
    new_left = [c + left_suffix if c.lower() in clashes else c for c in left_columns]
    new_right = [c + right_suffix if c.lower() in clashes else c for c in right_cols]
    seen: set[str] = set()
    for name in new_left + new_right:
        if name.lower() in seen:
            raise ValueError(f"column {name!r} would appear twice after the join")
        seen.add(name.lower())
    return new_left, right_cols, new_right


def column_origins(frames: Sequence[DataFrame], on: str, suffixes: Sequence[tuple[str, str]]
                   ) -> list[tuple[str, int, str]]:
    """Columns of the left joins of ``frames`` in turn: name, frame number, source column."""
    left_key = require_column(frames[0], on)
    origins = [(c, 0, c) for c in frames[0].columns]
    for number, (right, pair) in enumerate(zip(frames[1:], suffixes), 1):
        new_left, right_cols, new_right = plan_column_names(
            [name for name, _, _ in origins], right.columns, left_key,
            require_column(right, on), pair)
        origins = [(new, *origin[1:]) for new, origin in zip(new_left, origins)] + \
            [(new, number, c) for new, c in zip(new_right, right_cols)]
    return origins


def heavy_keys(frames: Sequence[DataFrame], on: str = KEY) -> DataFrame:
    """Keys that make more joined rows than an average shuffle partition holds.

    For each: ``rows_<n>``, its rows in frame ``n``, and ``parts_<n>``, into how many
    parts they are divided. The product of the parts is the number of buckets. The
    frames with most rows of the key are divided first, and never into more parts
    than rows, so a bucket reads at most as many rows of a frame as it makes.
    There are fewer such keys than shuffle partitions. They are stored in the shared
    folder, so that every step of the join sees the same ones.
    """
    spark = frames[0].sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = reduce(DataFrame.unionAll, [
        frame.select(col(require_column(frame, on)).alias(_HEAVY), F.lit(n).alias("frame"))
        for n, frame in enumerate(frames)])
    numbers = range(len(frames))
    rows = [F.col(f"rows_{n}") for n in numbers]
    made = reduce(mul, [F.greatest(r, F.lit(1)) for r in rows[1:]], rows[0].cast("double"))
    counted = (keys.groupBy(_HEAVY)
               .agg(*[F.count_if(F.col("frame") == n).alias(f"rows_{n}") for n in numbers])
               .withColumn("made", made))
    average = counted.agg(F.nullif(F.sum("made"), F.lit(0.0)) / partitions).scalar()
    heavy = counted.withColumn("share", F.col("made") / average).where("share > 1")

    def parts(n: int) -> Column:
        first = [F.when((rows[m] > rows[n]) | ((rows[m] == rows[n]) & F.lit(m < n)),
                        F.greatest(rows[m], F.lit(1)).cast("double")).otherwise(1.0)
                 for m in numbers if m != n]
        wanted = F.ceil(F.col("share") * BUCKETS_PER_PARTITION / reduce(mul, first))
        return F.greatest(F.least(wanted, rows[n]), F.lit(1)).cast("bigint").alias(f"parts_{n}")

    # One file for the few heavy keys; the shuffle before it leaves the counting to all tasks.
    return kept(heavy.select(_HEAVY, *rows, *[parts(n) for n in numbers]).repartition(1))


def _spread(side: DataFrame, number: int, heavy: DataFrame, frames: int) -> DataFrame:
    """The rows of one side by key and bucket; ordinary keys have bucket 0 alone.

    Repeated rows of a heavy key become one row with a count, cut into as many
    chunks as the key has parts here. A hash of the row and the chunk's number choose
    the part, so a task that runs again chooses the same. The row goes to all buckets
    of its part. ``__has_<n>`` tells whether a heavy key has rows in frame ``n``.
    """
    columns = [col(c) for c in side.columns]
    # Grouping takes -0.0 for 0.0; their texts differ, and each group keeps its own value.
    floats = [c for c, kind in side.dtypes if "double" in kind or "float" in kind]
    texts = [col(c).cast("string").alias(f"__text_{n}") for n, c in enumerate(floats)]
    heavy = F.broadcast(heavy)  # fewer rows than there are shuffle partitions
    same_key = F.col(_KEY).eqNullSafe(F.col(_HEAVY))
    one = F.lit(1).cast("bigint")
    ordinary = side.join(heavy, same_key, "left_anti").select(
        *columns, (one - 1).alias(_BUCKET), one.alias(_COPIES),
        *[F.lit(False).alias(f"__has_{n}") for n in range(frames)])

    parts = [F.col(f"parts_{n}") for n in range(frames)]
    own = parts[number]
    inner = reduce(mul, parts[:number], one)
    others = reduce(mul, parts[number + 1:], inner)
    chunks = F.least(F.col(_COPIES), own)
    chunked = (side.join(heavy, same_key, "left_semi")
               .groupBy(*[col(c) for c in side.columns if c not in floats], *texts)
               .agg(F.count(F.lit(1)).alias(_COPIES), *[F.first(col(c)).alias(c) for c in floats])
               .join(heavy, same_key)
               .withColumn(_CHUNK, F.explode(F.sequence(one - 1, chunks - 1))))
    part = F.pmod(F.pmod(F.xxhash64(*columns), own) + F.col(_CHUNK), own)
    buckets = F.transform(F.sequence(one - 1, others - 1), lambda n: (
        F.floor(n / inner) * inner * own + part * inner + n % inner))
    copies = F.floor(F.col(_COPIES) / chunks) + F.when(
        F.col(_CHUNK) < F.col(_COPIES) % chunks, 1).otherwise(0)
    split = chunked.select(*columns, F.explode(buckets).alias(_BUCKET), copies.alias(_COPIES),
                           *[(F.col(f"rows_{n}") > 0).alias(f"__has_{n}") for n in range(frames)])
    return ordinary.unionAll(split).select(
        F.coalesce(F.col(_KEY).cast("string"), F.lit("")).alias(_PLACE[0]),
        F.col(_KEY).isNull().alias(_PLACE[1]), "*").drop(_KEY)


def _left_joins(frames: Sequence[DataFrame], on: str, suffixes: Sequence[tuple[str, str]]
                ) -> DataFrame:
    """The first frame left-joined to each of the others in turn."""
    origins = column_origins(frames, on, suffixes)
    output = [col(name) for name, _, _ in origins]
    sides = [frame.select(col(require_column(frame, on)).alias(_KEY),
                          *[col(c).alias(name) for name, n, c in origins if n == number])
             for number, frame in enumerate(frames)]
    heavy = heavy_keys(frames, on)
    wide = sides[0]
    if heavy.isEmpty():
        for number, right in enumerate(sides[1:], 1):
            right = right.withColumnRenamed(_KEY, f"{_KEY}_{number}")
            wide = wide.join(right, F.col(_KEY).eqNullSafe(F.col(f"{_KEY}_{number}")), "left")
        return wide.select(output)

    # A set number of partitions keeps adaptive execution from merging buckets that
    # are small to read but make many rows.
    partitions = int(wide.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wide = _spread(wide, 0, heavy, len(frames)).repartition(partitions, *_PLACE)
    for number, right in enumerate(sides[1:], 1):
        copies = f"{_COPIES}_{number}"
        right = (_spread(right, number, heavy, len(frames))
                 .withColumnRenamed(_COPIES, copies)
                 .drop(*[f"__has_{n}" for n in range(len(frames))]))
        # Where the key has rows on the right, a bucket without any makes no row.
        wide = wide.join(right, _PLACE, "left").where(
            ~F.col(f"__has_{number}") | F.col(copies).isNotNull())
    for copies in [_COPIES, *[f"{_COPIES}_{n}" for n in range(1, len(frames))]]:
        times = F.coalesce(F.col(copies), F.lit(1).cast("bigint"))
        wide = wide.withColumn(copies, F.explode(F.sequence(F.lit(1).cast("bigint"), times)))
    return wide.select(output)


def left_join_suffixed(left: DataFrame, right: DataFrame, on: str = KEY,
                       suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left outer equi-join on ``on`` that emits the key once and suffixes clashes.

    Every left row is kept and paired with each right row of the same key (NULL
    matches NULL), or once with NULL right columns when none matches. Columns:
    the left columns in order, then the right columns without the key. A column
    name found on both sides gets ``suffixes[0]`` on the left and
    ``suffixes[1]`` on the right; an empty suffix keeps the name.
    """
    return _left_joins([left, right], on, [suffixes])


# The tables joined to ``assembly``, in join order.
WIDE_RIGHT_TABLES = ("assembly_stats", "checkm2", "run", "sylph")
WIDE_SUFFIXES = [("_x", "_y"), *[("", f"_{name}") for name in WIDE_RIGHT_TABLES[1:]]]


def _wide_frames(sources: Mapping[str, DataFrame]) -> list[DataFrame]:
    return [sources[name] for name in ("assembly", *WIDE_RIGHT_TABLES)]


def sample_wide_table(sources: Mapping[str, DataFrame], on: str = KEY) -> DataFrame:
    """The wide table: ``assembly`` left-joined to the other four source tables.

    ``sources`` maps table names to frames.
    """
    return _left_joins(_wide_frames(sources), on, WIDE_SUFFIXES)


def wide_column_origins(sources: Mapping[str, DataFrame], on: str = KEY
                        ) -> dict[str, tuple[str, str]]:
    """For each wide-table column, the source table and column it comes from."""
    tables = ("assembly", *WIDE_RIGHT_TABLES)
    return {name: (tables[number], column) for name, number, column
            in column_origins(_wide_frames(sources), on, WIDE_SUFFIXES)}


# Equivalent SQL (DuckDB or Spark SQL) for the wide table over views named
# after the five source tables.
SAMPLE_WIDE_TABLE_SQL = """
SELECT a.sample_accession, a.status AS status_x, a.assembler, a.assembler_args, a.dataset,
       a.assembled_at, s.total_length, s.number_of_contigs, s.n50, s.status AS status_y,
       c.completeness, c.contamination, c.status, c.checkm2_version,
       r.run_accession, r.instrument_platform, r.instrument_model, r.read_count, r.base_count,
       r.first_public, y.run_accession AS run_accession_sylph, y.Species,
       y.taxonomic_abundance, y.adjusted_ani, y.eff_cov
FROM assembly a
LEFT JOIN assembly_stats s ON a.sample_accession IS NOT DISTINCT FROM s.sample_accession
LEFT JOIN checkm2 c ON a.sample_accession IS NOT DISTINCT FROM c.sample_accession
LEFT JOIN run r ON a.sample_accession IS NOT DISTINCT FROM r.sample_accession
LEFT JOIN sylph y ON a.sample_accession IS NOT DISTINCT FROM y.sample_accession
"""



def with_wide_table(sql: str) -> str:
    """``sql`` preceded by a definition of ``atb_tables`` as the wide table."""
    return f"WITH atb_tables AS ({SAMPLE_WIDE_TABLE_SQL}) {sql}"


# Equivalent SQL for ``left_join_suffixed(assembly, checkm2)``.
LEFT_JOIN_SUFFIXED_SQL = """
SELECT a.sample_accession, a.status AS status_x, a.assembler, a.assembler_args, a.dataset,
       a.assembled_at, c.completeness, c.contamination, c.status AS status_y, c.checkm2_version
FROM assembly a
LEFT JOIN checkm2 c ON a.sample_accession IS NOT DISTINCT FROM c.sample_accession
"""
