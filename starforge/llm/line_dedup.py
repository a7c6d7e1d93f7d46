"""Removing lines that repeat across a corpus, exactly or with small edits, in built-in functions.

A line is normalised to its runs of letters and digits in lower case. Two lines are linked if their
normal forms are alike by edit distance. Of each connected group the first occurrence stays.

Equal lines are reduced to one before anything is compared. A line's seeds are those of its long
byte n-grams that hash lowest, and its sketch is a bit set of short ones. The pairs worth comparing
have a seed at about the same place, and overlapping sketches. That search can miss a pair, most
easily one with typos strewn all over it, but no link is made without the edit distance.

Seeds, sketches and pairs can outweigh the text. They are shuffled in passes, each of which takes
less disk than the text and frees it for the next.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.documents import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    deduplicate_documents,
    document_key,
    materialize,
    materialize_with_cleanup,
    with_text_hash,
)
from starforge.llm.tasks import slice_by_size
from starforge.operators.components import find_connected_components
from starforge.operators.frames import repartition_for_explode, union_all
from starforge.operators.joins import semi_join, anti_join, lookup
from starforge.session import releasing_shuffles

_Step = Callable[[DataFrame], DataFrame]


class _LengthBand(NamedTuple):
    """How pairs are searched whose longer line has a length ``above`` and ``up_to`` these."""

    above: int
    up_to: float
    seed_bytes: int
    gram_bytes: int
    min_overlap: float
    cells: int


# Few long n-grams of a short line survive an edit, and long lines share short n-grams by chance.
_LENGTH_BANDS = (
    _LengthBand(0, 5, 3, 2, 0.45, 0),
    _LengthBand(5, 16, 4, 2, 0.5, 0),
    _LengthBand(16, 28, 6, 3, 0.42, 0),
    _LengthBand(28, 48, 7, 3, 0.44, 4),
    _LengthBand(48, 96, 10, 4, 0.35, 5),
    _LengthBand(96, 256, 13, 5, 0.28, 6),
    _LengthBand(256, math.inf, 16, 6, 0.21, 6),
)
_SEEDS_PER_LINE = 32
# A scale's cells divide a line's positions, and as many divide this range of log lengths.
_LOG_LENGTH_RANGE = 2.4
_SKETCH_COLUMNS = [f"sketch{at}" for at in range(8)]
_SKETCH_BITS = 64 * len(_SKETCH_COLUMNS)
_SKETCH_NGRAMS = 192
_HASH_BITS = 48
# A third of such runs of bytes survive when a fifth of a line is mistyped.
_SHINGLE_BYTES = 5
_MIN_SHINGLE_OVERLAP = 1 / 6

_POSITION_COLUMNS = ("doc_id", "text_hash", "line_no")
_PAIR_COLUMNS = ["one", "other"]
_NODE_COLUMNS = ["one_node", "other_node"]

# None of these changes the result, only the work that it takes.
_CROWD = 32
_CLOSE_SEEDS = 4
_LINES_PER_TILE = 256
_MIN_PASS_BYTES = 128 << 20
_PASS_BYTES_PER_CHARACTER = 0.8
_BAND_BITS = 3
_SEED_ROW_BYTES = 13
_MEMBER_ROW_BYTES = 200
_SHORT_LINE_LENGTH = 128
_HIGH_SHINGLE_OVERLAP = 0.75
_LONG_LINE_LENGTH = 1500
_SECTION_LENGTH = 256
_COUNTED_CHARACTERS = 32
_PIECE_LENGTH = 12
_MAX_PIECES = 2000
_COMMON_SEPARATORS = " \t\r,.;:!?'\"()/=|-"
_COMMON_LETTERS = "".join(filter(str.isalnum, map(chr, range(256))))


def _normalize_line(line: str) -> Column:
    """A line's words in lower case, with one space between them.

    Listed characters are matched much faster than Unicode classes, so plain lines are cut at those.
    A single space is right as it is.
    """
    is_plain = F.col(line).rlike(rf"\A[{_COMMON_LETTERS}{_COMMON_SEPARATORS}]*\z")
    separator = f"[{_COMMON_SEPARATORS}]"
    plain = F.regexp_replace(F.lower(line), f"{separator}(?:{separator}+|(?<! ))", " ")
    general = F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", " ")
    return F.trim(F.when(is_plain, plain).otherwise(general))


def _is_repetitive(line: str) -> Column:
    """Whether what stands at one of four places in a line has stood in it before."""
    width = F.lit(_LENGTH_BANDS[-1].seed_bytes)
    starts = [((F.length(line) - width) * (n / 4)).cast("int") for n in range(1, 5)]
    return F.greatest(
        *[F.position(F.substring(line, at, width), line) < at for at in starts]
    )


def _line_position() -> Column:
    """Where a line stands. Places sort in the order in which occurrences count as first."""
    return F.struct(*_POSITION_COLUMNS)


def _position_join_conditions() -> list[Column]:
    """Join keys field by field, which sort and compare far faster than a struct."""
    place = F.col("place")
    same_line = [F.col(name) == place[name] for name in ("text_hash", "line_no")]
    return [*same_line, F.col("doc_id").eqNullSafe(place["doc_id"])]


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Each line that has words, with its place."""
    lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    has_words = F.col("line").rlike(r"[\p{L}\p{M}\p{N}]")
    return with_text_hash(docs).select("doc_id", "text_hash", lines).filter(has_words)


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Each normal form, as ``line``, with its first ``place``, an ``id`` and its ``length``."""
    lines = _explode_lines(docs).select(
        _line_position().alias("place"), _normalize_line("line").alias("line")
    )
    first = lines.groupBy("line").agg(F.min("place").alias("place"))
    return first.select(
        "*",
        F.monotonically_increasing_id().alias("id"),
        F.length("line").alias("length"),
        _is_repetitive("line").alias("is_repetitive"),
    )


def _materialize_and_release_shuffles(rows: DataFrame, label: str) -> DataFrame:
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows, label)


def _collect_sum(rows: DataFrame, value: Column | str) -> float:
    return rows.agg(F.sum(value)).first()[0] or 0


def _band_param(field: str) -> Column:
    return F.lit([getattr(scale, field) for scale in _LENGTH_BANDS])[F.col("scale")]


def _assign_length_bands(
    lines: DataFrame, min_similarity: float, width: str
) -> DataFrame:
    """A line at each ``scale`` where it, or a longer line like it, can belong.

    Its ``bytes`` hold so many ``grams`` of the ``width`` that this field of the scale gives.
    """
    length = F.col("length")
    scales = [
        F.when(
            (length > scale.above * min_similarity) & (length <= scale.up_to), number
        )
        for number, scale in enumerate(_LENGTH_BANDS)
    ]
    scaled = lines.withColumn("scale", F.explode(F.array(*scales))).dropna(
        subset="scale"
    )
    padded = F.concat(F.lit(" "), "line", F.lit(" ")).cast("binary")
    scaled = scaled.withColumns({"bytes": padded, "width": _band_param(width)})
    return scaled.withColumn(
        "grams", F.greatest(F.length("bytes") - F.col("width") + 1, F.lit(1))
    )


def _ngram_hash(line: Column, start: Column) -> Column:
    gram = F.substring(line, start, F.col("width"))
    return F.shiftrightunsigned(F.xxhash64(gram, "scale"), 64 - _HASH_BITS)


def _hash_threshold(expected: int) -> Column:
    """The hash up to which a line has about ``expected`` n-grams."""
    return (F.lit(expected << _HASH_BITS) / F.col("grams")).cast("long")


def _explode_ngram_hashes(scaled: DataFrame, ceiling: Column) -> DataFrame:
    """A row per n-gram, with its ``start``, its ``hash`` and its line's ``ceiling``."""
    # Exploded, the ceiling is computed once for a line and not again for each n-gram.
    lines = scaled.withColumn("ceiling", F.explode(F.array(ceiling)))
    grams = lines.withColumn("start", F.explode(F.sequence(F.lit(1), "grams")))
    return grams.withColumn("hash", _ngram_hash(F.col("bytes"), F.col("start")))


def _sketches(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Per line and scale, a bit set of its n-grams and the share of bits that stay ``clear``.

    Two unrelated sets leave the product of their shares clear. Holding ``min_overlap`` of this
    line's n-grams in common raises that by the factor ``lift``.
    """
    scaled = _assign_length_bands(lines, min_similarity, "gram_bytes")
    grams = _explode_ngram_hashes(scaled, _hash_threshold(_SKETCH_NGRAMS))
    # The first n-gram always passes, so that a line without low hashes gets an empty sketch.
    bit = F.expr(
        f"if(start > 1 OR hash <= ceiling, int(hash & {_SKETCH_BITS - 1}), -1)"
    )
    grams = grams.filter("start = 1 OR hash <= ceiling").withColumn("bit", bit)
    words = [
        F.expr(
            f"bit_or(if(shiftright(bit, 6) = {at}, shiftleft(1L, bit & 63), 0L)) AS {word}"
        )
        for at, word in enumerate(_SKETCH_COLUMNS)
    ]
    clear = _zero_bit_fraction(_SKETCH_COLUMNS)
    lift = F.pow(clear, -_band_param("min_overlap")).cast("float")
    sketches = grams.groupBy("id", "scale", "length").agg(*words)
    return sketches.withColumns({"clear": clear, "lift": lift})


def _zero_bit_fraction(words: list[str]) -> Column:
    return 1 - F.expr(" + ".join(f"bit_count({word})" for word in words)) / _SKETCH_BITS


def _assign_seed_buckets(scaled: DataFrame, ceiling: Column) -> DataFrame:
    """A ``bucket`` for each seed: its bytes, roughly where it stands, and the line's rough length.

    That keeps apart most lines that merely share a phrase. Every seed shifts the borders of its
    cells, so that two alike lines are never parted by all of them.
    """

    def cell(value: Column, lowest_bit: int) -> Column:
        shift = F.shiftright("hash", lowest_bit).bitwiseAND(255) / 256
        return F.floor(value * _band_param("cells") + shift)

    position = cell(F.col("start") / F.col("grams"), 0)
    length = cell(F.log("length") / _LOG_LENGTH_RANGE, 8)
    key = F.shiftrightunsigned(
        F.xxhash64("hash", position, length), 64 - _HASH_BITS + _BAND_BITS
    )
    bucket = F.shiftleft(key, _BAND_BITS).bitwiseOR(F.col("scale")).alias("bucket")
    return (
        _explode_ngram_hashes(scaled, ceiling)
        .filter("hash <= ceiling")
        .select(bucket, "id", "scale")
    )


def _generate_seeds(lines: DataFrame, min_similarity: float) -> DataFrame:
    """A row per line and seed, as ``bucket``. Rows can repeat.

    A repetitive line has too few different n-grams to count on low ones, so it sorts them all.
    """

    def last_seed(line: Column) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(1), "grams"), lambda start: _ngram_hash(line, start)
        )
        return F.array_max(
            F.slice(F.sort_array(F.array_distinct(hashes)), 1, _SEEDS_PER_LINE)
        )

    scaled = _assign_length_bands(lines, min_similarity, "seed_bytes")
    # As a column, and not a lambda's argument, all the bytes would be copied for each n-gram.
    ceiling = F.transform(F.array("bytes"), last_seed)[0]
    ranked = _materialize_and_release_shuffles(
        _assign_seed_buckets(scaled.filter("is_repetitive"), ceiling).distinct(),
        "line-seeds",
    )
    return _assign_seed_buckets(
        scaled.filter("NOT is_repetitive"), _hash_threshold(_SEEDS_PER_LINE)
    ).union(ranked)


def _members(seeds: DataFrame) -> DataFrame:
    """A row per line and ``bucket`` where it has company, with its ``count`` and one ``pivot``."""
    bucket = Window.partitionBy("bucket")
    count = F.count("*").over(bucket)
    pivot = F.min("id").over(bucket)
    # Most seeds stand alone. One sort drops them far faster than a hash table of them all.
    shared = (
        repartition_for_explode(seeds, "bucket")
        .withColumn("count", count)
        .filter("count > 1")
    )
    scale = F.col("bucket").bitwiseAND(2**_BAND_BITS - 1).cast("int")
    members = shared.select("bucket", "id").distinct()
    return members.withColumns({"pivot": pivot, "scale": scale, "count": count}).filter(
        "count > 1"
    )


def _select_pivots(members: DataFrame) -> DataFrame:
    """For each line the pivots of its crowded buckets, and the one with most of its seeds."""
    members = members.filter(F.col("id") != F.col("pivot"))
    crowds = members.filter(F.col("count") > _CROWD).select("id", "scale", "pivot")
    shared = (
        members.groupBy(*crowds.columns).count().filter(F.col("count") >= _CLOSE_SEEDS)
    )
    closest = shared.groupBy("id", "scale").agg(
        F.max_by("pivot", "count").alias("pivot")
    )
    return crowds.union(closest).distinct()


def _get_size_two_bucket_pairs(members: DataFrame) -> DataFrame:
    """The only pair of each bucket of two, as a line and its pivot."""
    return members.filter("count = 2 AND id != pivot").select("id", "scale", "pivot")


def _filter_cross_component_pairs(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs between different groups of ``roots``, with those groups as their nodes."""
    groups = broadcast_if_small(roots)
    columns = pairs.columns
    for node in _NODE_COLUMNS:
        pairs = lookup(pairs, groups.toDF(node, f"{node}_root"), node)
    one, other = (F.coalesce(f"{node}_root", node) for node in _NODE_COLUMNS)
    nodes = dict(zip(_NODE_COLUMNS, (F.least(one, other), F.greatest(one, other))))
    return pairs.filter(one != other).withColumns(nodes).select(*columns)


def _seats(members: DataFrame) -> DataFrame:
    """Per line and scale, its ``seats`` in the buckets that hold another ``node`` too.

    All lines list their seats in the same order. A probe is outside its bucket's largest node.
    """
    size = F.count("*").over(Window.partitionBy("bucket", "node"))
    mixed = (
        repartition_for_explode(members, "bucket")
        .withColumn("size", size)
        .filter("size < count")
    )
    largest = F.max(F.struct("size", "node")).over(Window.partitionBy("bucket"))["node"]
    seat = F.struct("count", "bucket", (F.col("node") != largest).alias("is_probe"))
    seats = F.sort_array(F.collect_list("seat"), asc=False).alias("seats")
    lines = repartition_for_explode(mixed.withColumn("seat", seat), "id", "scale")
    return lines.groupBy("id", "scale", "node").agg(seats)


def _explode_bucket_memberships(lines: DataFrame) -> DataFrame:
    """A row for each of a line's ``seats``, with the buckets of its ``earlier`` ones."""
    earlier = F.slice("seats.bucket", 1, F.col("at")).alias("earlier")
    members = lines.select("*", F.posexplode("seats").alias("at", "seat"))
    return members.select(*lines.drop("seats").columns, "seat.*", earlier)


def _is_first_shared_bucket() -> Column:
    """Whether ``a`` and ``b`` share no ``earlier`` bucket."""
    return ~F.arrays_overlap("a.earlier", "b.earlier")


def _max_edit_distance(
    length: Column, other_length: Column, min_similarity: float
) -> Column:
    longer = F.greatest(length, other_length)
    return F.floor(longer * (1 - min_similarity) + 1e-9).cast("int")


def _lengths_compatible(
    length: Column, other_length: Column, min_similarity: float
) -> Column:
    return F.abs(length - other_length) <= _max_edit_distance(
        length, other_length, min_similarity
    )


def _shared_shingle_starts(one: Column, other: Column, allowed: Column) -> Column:
    """The starts of short runs of ``one`` that are in ``other``, near where edits can move them."""

    def starts(both: Column) -> Column:
        one = both["one"]
        other = both["other"]
        reach = both["reach"]
        size = F.length(one)
        growth = F.length(other) - F.length(one)

        def is_found(start: Column) -> Column:
            first = F.greatest(start + F.least(growth, F.lit(0)) - reach, F.lit(1))
            nearby = F.substring(
                other, first, F.abs(growth) + 2 * reach + _SHINGLE_BYTES
            )
            return F.contains(nearby, F.substring(one, start, _SHINGLE_BYTES))

        return F.filter(F.sequence(F.lit(1), size, F.lit(_SHINGLE_BYTES)), is_found)

    reach = (
        F.ceil(F.octet_length(one) / F.length(one) * allowed / 2)
        .cast("int")
        .alias("reach")
    )
    both = F.struct(
        one.cast("binary").alias("one"), other.cast("binary").alias("other"), reach
    )
    return F.transform(F.array(both), starts)[0]


def _edits_at_most(one: Column, other: Column) -> Column:
    """Find the pieces of ``one`` in ``other``, in order, and count all between them as edits."""

    def state(at: Column, unmatched: Column, edits: Column) -> Column:
        return F.struct(
            at.alias("at"), unmatched.alias("unmatched"), edits.alias("edits")
        )

    def edits_up_to(so_far: Column, position: Column) -> Column:
        return so_far["edits"] + F.greatest(
            so_far["unmatched"], position - so_far["at"]
        )

    def find(so_far: Column, piece: Column) -> Column:
        def advance(found: Column) -> Column:
            missed = state(
                so_far["at"], so_far["unmatched"] + F.length(piece), so_far["edits"]
            )
            matched = state(
                found + F.length(piece), F.lit(0), edits_up_to(so_far, found)
            )
            return F.when(found > 0, matched).otherwise(missed)

        return F.transform(F.array(F.position(piece, other, so_far["at"])), advance)[0]

    width = F.greatest(F.lit(_PIECE_LENGTH), F.ceil(F.length(one) / _MAX_PIECES))
    pieces = F.regexp_extract_all(one, F.concat(F.lit(".{1,"), width, F.lit("}")), 0)
    start = state(F.lit(1), F.lit(0), F.lit(0))
    return F.aggregate(
        pieces, start, find, lambda end: edits_up_to(end, F.length(other) + 1)
    )


def _edit_distance_lower_bound(one: Column, other: Column) -> Column:
    """The copies of some characters that ``one`` must lose, and the length that it must gain."""

    def add_surplus(edits: Column, character: Column) -> Column:
        own, needed = (
            F.length(x) - F.length(F.replace(x, character)) for x in (one, other)
        )
        return edits + F.greatest(own - needed, F.lit(0))

    characters = F.slice(F.array_distinct(F.split(one, "")), 1, _COUNTED_CHARACTERS)
    growth = F.greatest(F.length(other) - F.length(one), F.lit(0))
    return F.aggregate(characters, growth, add_surplus)


def _edit_distance_upper_bound(one: Column, other: Column) -> Column:
    """The distances between corresponding sections, summed. The whole distance is no larger."""
    sections = F.ceil(F.length(one) / _SECTION_LENGTH)

    def section(line: Column, number: Column) -> Column:
        start, end = (
            (F.length(line) * n / sections).cast("int") for n in (number - 1, number)
        )
        return F.substring(line, start + 1, end - start)

    def add_edits(edits: Column, number: Column) -> Column:
        return edits + F.levenshtein(section(one, number), section(other, number))

    return F.aggregate(F.sequence(F.lit(1), sections), F.lit(0), add_edits)


class _LineClusterer:
    """Finds the connected groups among distinct lines."""

    def __init__(self, lines: DataFrame, min_similarity: float):
        self._lines = lines
        self._min_similarity = min_similarity
        self._pass_bytes = max(
            _MIN_PASS_BYTES, _PASS_BYTES_PER_CHARACTER * _collect_sum(lines, "length")
        )

        seeds = _generate_seeds(lines, min_similarity)
        scaled = _assign_length_bands(lines, min_similarity, "seed_bytes")
        line_bytes = F.least("length", F.lit(_SEEDS_PER_LINE)) * _SEED_ROW_BYTES
        self._members = union_all(
            self._in_passes(_members, seeds.filter(scales), ["bucket"], size)
            for scales, size in self._scale_runs(scaled, line_bytes)
        )
        self._sketches = _materialize_and_release_shuffles(
            _sketches(lines, min_similarity), "line-sketches"
        )

    def roots(self) -> DataFrame:
        """Each line's id, as ``node``, that is connected to a smaller one, and their ``root``.

        Lines are first compared with pivots, which joins most near copies without listing their
        pairs. Each group is then one node, and only lines of different nodes are paired.
        Most seeds that are shared by chance are shared by just two lines, which need no pairing.
        """
        pivots = _materialize_and_release_shuffles(
            _select_pivots(self._members), "line-pivots"
        )
        known = _materialize_and_release_shuffles(
            pivots.union(_get_size_two_bucket_pairs(self._members)).distinct(),
            "line-couples",
        )
        paired = union_all(
            self._in_passes(partial(self._pivot_pairs, scales), known, ["id"], size)
            for scales, size in self._scale_runs(known, F.lit(_MEMBER_ROW_BYTES))
        )
        tried = semi_join(paired, pivots.select("pivot", "id").toDF(*_PAIR_COLUMNS))
        roots = find_connected_components(self._links(tried))
        candidates = self._candidates(roots).union(
            _filter_cross_component_pairs(paired, roots)
        )
        candidates = anti_join(candidates, tried.select(*_PAIR_COLUMNS))
        return find_connected_components(roots.union(self._joining(candidates)))

    def _candidates(self, roots: DataFrame) -> DataFrame:
        """The promising pairs across the groups of ``roots``, from the first bucket they share."""
        groups = broadcast_if_small(roots.withColumnRenamed("node", "id"))
        nodes = lookup(self._members.filter("count > 2"), groups, "id")
        lines = _materialize_and_release_shuffles(
            _seats(nodes.withColumn("node", F.coalesce("root", "id"))), "line-seats"
        )

        def searched(step: _Step, crowded: bool, copies: Column) -> Iterator[DataFrame]:
            def takes(count: Column) -> Column:
                return (count > min(_CROWD, _LINES_PER_TILE)) == crowded

            own = lines.filter(F.exists("seats.count", takes))
            is_own = takes(F.col("count"))
            runs = self._scale_runs(
                _explode_bucket_memberships(own).filter(is_own),
                copies * _MEMBER_ROW_BYTES,
            )
            for scales, size in runs:
                sketches = self._sketches.filter(scales)
                sketched = lookup(
                    own.filter(scales), sketches, ["id", "scale"], "inner"
                )
                yield self._in_passes(
                    step,
                    _explode_bucket_memberships(sketched).filter(is_own),
                    ["bucket"],
                    size,
                )

        small = searched(self._bucket_pairs, False, F.lit(1))
        large = searched(self._probe_pairs, True, 2 + F.col("count") / _LINES_PER_TILE)
        return union_all([*small, *large])

    def _joining(self, candidates: DataFrame) -> DataFrame:
        """Pairs of nodes that connect all that the links among ``candidates`` do.

        Each line's most promising pair goes first. Pairs that are then connected need no comparing.
        """
        pairs = candidates.repartition("other").groupBy(
            *_PAIR_COLUMNS, *_NODE_COLUMNS, "characters"
        )
        pairs = pairs.agg(F.max("overlap").alias("overlap"))
        rank = F.row_number().over(
            Window.partitionBy("other").orderBy(F.desc("overlap"), "one")
        )
        pairs = _materialize_and_release_shuffles(
            pairs.withColumn("is_best", rank == 1).drop("overlap"), "line-partners"
        )
        roots = find_connected_components(self._links(pairs.filter("is_best")))
        return roots.union(
            self._links(
                _filter_cross_component_pairs(pairs.filter("NOT is_best"), roots)
            )
        )

    def _scale_runs(
        self, rows: DataFrame, row_bytes: Column
    ) -> Iterator[tuple[Column, int]]:
        """A condition for each run of scales that fits a pass, or each larger scale, and its bytes.

        Unlike a share of keys, scales are picked before n-grams are hashed or sketches shuffled.
        """
        found = dict(rows.groupBy("scale").agg(F.sum(row_bytes).cast("long")).collect())
        sizes = np.array([found.get(scale, 0) for scale in range(len(_LENGTH_BANDS))])
        for run in slice_by_size(sizes, int(self._pass_bytes)):
            yield F.col("scale").between(run.start, run.stop - 1), int(sizes[run].sum())

    def _in_passes(
        self, step: _Step, rows: DataFrame, keys: list[str], size: float
    ) -> DataFrame:
        """Apply ``step``, which shuffles about ``size`` bytes, to a share of ``keys`` at a time."""
        passes = max(1, math.ceil(size / self._pass_bytes))
        turn = F.pmod(F.xxhash64(*keys), F.lit(passes))
        return union_all(
            _materialize_and_release_shuffles(step(rows.filter(turn == n)), "line-pass")
            for n in range(passes)
        )

    def _lines_with(self, ids: DataFrame) -> DataFrame:
        """Just these lines, so that later joins move no other text. A copy, if they are many."""
        lines = self._lines.select("id", "line")
        ids = _materialize_and_release_shuffles(ids.distinct(), "line-ids")
        if ids.count() <= MAX_BROADCAST_ROWS:
            return semi_join(lines, F.broadcast(ids))
        return _materialize_and_release_shuffles(semi_join(lines, ids), "line-texts")

    def _pivot_pairs(self, scales: Column, members: DataFrame) -> DataFrame:
        sketches = self._sketches.filter(scales)
        keys = ["id", "scale"]
        sketch = F.struct(*sketches.columns, F.col("id").alias("node"))
        members = lookup(members.filter(scales), sketches, keys, "inner")
        pivots = members.select(F.col("pivot").alias("id"), "scale", sketch.alias("a"))
        pairs = lookup(pivots, sketches, keys, "inner").select("a", sketch.alias("b"))
        return self._promising(pairs, F.lit(True))

    def _bucket_pairs(self, members: DataFrame) -> DataFrame:
        members = repartition_for_explode(members, "bucket")
        pairs = members.alias("a").hint("merge").join(members.alias("b"), "bucket")
        return self._promising(
            pairs.filter(F.col("a.node") < F.col("b.node")), _is_first_shared_bucket()
        )

    def _probe_pairs(self, members: DataFrame) -> DataFrame:
        """Each probe with the members of its bucket that belong to another node.

        A large bucket is cut into tiles, and each probe visits them all.
        """
        tiles = F.ceil(F.col("count") / _LINES_PER_TILE)
        tiled = members.withColumn("tile", F.pmod(F.xxhash64("id"), tiles))
        every_tile = F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1))
        probes = members.filter("is_probe").withColumn("tile", every_tile)
        probes, tiled = (
            repartition_for_explode(side, "bucket", "tile") for side in (probes, tiled)
        )
        pairs = (
            probes.alias("a").hint("merge").join(tiled.alias("b"), ["bucket", "tile"])
        )
        is_first_visit = ~F.col("b.is_probe") | (F.col("a.id") < F.col("b.id"))
        are_apart = F.col("a.node") != F.col("b.node")
        return self._promising(
            pairs.filter(is_first_visit & are_apart), _is_first_shared_bucket()
        )

    def _promising(self, pairs: DataFrame, is_new: Column) -> DataFrame:
        """Ids, nodes, joint length and overlap of ``a`` and ``b``, if lengths and sketches fit."""
        one, other = F.col("a.length"), F.col("b.length")
        clear = _zero_bit_fraction([f"a.{word} | b.{word}" for word in _SKETCH_COLUMNS])
        overlap = F.try_divide(clear, F.col("a.clear") * F.col("b.clear"))
        can_fit = _lengths_compatible(one, other, self._min_similarity)
        return pairs.filter(
            can_fit & (overlap >= F.least("a.lift", "b.lift")) & is_new
        ).select(
            F.least("a.id", "b.id").alias("one"),
            F.greatest("a.id", "b.id").alias("other"),
            F.least("a.node", "b.node").alias("one_node"),
            F.greatest("a.node", "b.node").alias("other_node"),
            (one + other).alias("characters"),
            overlap.cast("float").alias("overlap"),
        )

    def _links(self, candidates: DataFrame) -> DataFrame:
        """The nodes of the pairs whose lines are alike. Each pair is compared once."""
        candidates = candidates.select(*_PAIR_COLUMNS, *_NODE_COLUMNS, "characters")
        candidates = _materialize_and_release_shuffles(
            candidates.distinct(), "line-pairs"
        )
        lines = self._lines_with(
            candidates.select(F.explode(F.array(*_PAIR_COLUMNS)).alias("id"))
        )

        def compared(pairs: DataFrame) -> DataFrame:
            for end in _PAIR_COLUMNS:
                pairs = lookup(
                    pairs, lines.selectExpr(f"id AS {end}", f"line AS {end}_line"), end
                )
            are_alike = self._are_alike(F.col("one_line"), F.col("other_line"))
            # As a filter, the comparison would move into the join, before the pairs are shared out.
            link = F.inline(F.when(are_alike, F.array(F.struct(*_NODE_COLUMNS))))
            return repartition_for_explode(pairs, *_PAIR_COLUMNS).select(link)

        size = 2 * _collect_sum(candidates, "characters")
        return self._in_passes(compared, candidates, _PAIR_COLUMNS, size)

    def _are_alike(self, one: Column, other: Column) -> Column:
        """The exact distance takes quadratic time, so it only decides where the bounds cannot."""
        allowed = _max_edit_distance(
            F.length(one), F.length(other), self._min_similarity
        )
        is_short = F.length(one) <= _SHORT_LINE_LENGTH
        is_long = F.length(one) > _LONG_LINE_LENGTH
        size = F.octet_length(one)

        def is_within(*lines: Column) -> Column:
            return F.call_function("levenshtein", *lines, allowed) >= 0

        def decide(runs: Column) -> Column:
            run_share = (
                F.size(runs) * _SHINGLE_BYTES / F.least(size, F.octet_length(other))
            )
            # With fewer runs in common, looking for whole pieces would rarely save the distance.
            seems_close = is_long | (run_share >= _HIGH_SHINGLE_OVERLAP)
            # Counting stops at too many edits, so it begins at the end where the lines differ more.
            start_alike = F.get(runs, F.shiftright(F.size(runs), 1)) < size / 2
            return (
                F.when(run_share < _MIN_SHINGLE_OVERLAP, False)
                .when(seems_close & (_edits_at_most(one, other) <= allowed), True)
                .when(
                    is_long & (_edit_distance_upper_bound(one, other) <= allowed), True
                )
                .when(start_alike, is_within(F.reverse(one), F.reverse(other)))
                .otherwise(is_within(one, other))
            )

        return (
            F.when(is_short, is_within(one, other))
            .when(is_long & (_edit_distance_lower_bound(one, other) > allowed), False)
            .otherwise(
                F.exists(F.array(_shared_shingle_starts(one, other, allowed)), decide)
            )
        )


def repeated_lines(docs: DataFrame, *, min_similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``line_no``, from 0, of each line that repeats an earlier one.

    Lines are linked if one minus their edit distance over the longer length is at least
    ``min_similarity``. The search is laid out for 0.8 and above, and misses more pairs below that.
    Earlier means by id, nulls first, then by the text's hash, then by position.
    """
    lines = _materialize_and_release_shuffles(_distinct_lines(docs), "distinct-lines")
    roots = (
        _LineClusterer(lines, min_similarity).roots().withColumnRenamed("node", "id")
    )
    groups = lookup(lines.select("id", "place"), roots, "id").groupBy(
        F.coalesce("root", "id")
    )
    first = groups.agg(F.min("place").alias("place")).select("place")
    return (
        _explode_lines(docs)
        .select(*_POSITION_COLUMNS)
        .join(first, _position_join_conditions(), "left_anti")
    )


def drop_repeated_lines(docs: DataFrame, *, min_similarity: float = 0.8) -> DataFrame:
    """The documents, with all their columns, whose ``text`` lacks the ``repeated_lines``.

    Lines end at line feeds, may be of any length, and keep their spelling and order. Lines without
    a letter or digit always stay, so empty and null texts come back as they are. A document that
    loses every line stays with an empty text. Rows equal in id and text become one row.

    The search's tables are about as large as the corpus, and are removed before it is rewritten.
    """

    def line_numbers() -> DataFrame:
        lines = repeated_lines(docs, min_similarity=min_similarity)
        return lines.groupBy(document_key()).agg(
            F.collect_set("line_no").alias("repeated")
        )

    with releasing_shuffles(docs.sparkSession):
        repeats = materialize_with_cleanup(line_numbers, "repeated-lines")
    marked = deduplicate_documents(docs).join(repeats, "document", "left")
    marked = marked.withColumn("lines", F.split("row.text", "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "repeated")
    shortened = F.array_join(F.transform(kept, lambda at: F.col("lines")[at]), "\n")
    text = F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(shortened)
    return marked.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
