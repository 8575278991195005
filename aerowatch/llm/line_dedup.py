"""Find lines that repeat an earlier line of the corpus, exactly or but for a few characters or words.

Lines within ``edits`` edits of each other agree on a whole segment if one of
them is cut into ``edits + 1`` segments. So every distinct line is indexed by
its segments and its length, and probes the index with those of its substrings
that can be a segment of a line at most ``edits`` shorter. Lines that meet are
compared with a bit-parallel edit distance over the diagonals within the band.

Lines may also differ in a share of their words, so the edits allowed rise with
their length. An edit changes two pairs of neighbouring words at most. So if all
lines put their word pairs in the same order, two near lines share one of the
first few, wherever it has moved. Lines that meet, and whose words have similar
parities, are compared with a bit-parallel edit distance over whole words.
All of it is made of Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowatch.operators.joins import bounded_broadcast
from aerowatch.session import materialize

# One edit changes how often a letter occurs by one at most, so lines whose counts
# differ more need no comparison. These letters are common in Latin script.
COUNTED = ("e", "n", "t", "i")

# One of so many lines is counted to find the frequent words: those that occur so often there, and at most so many.
COUNTED_LINES = 16
COMMON_COUNT = 8
MOST_COMMON = 4096
LAST_LONG = (1 << 63) - 1
# Lines that are not near the first line at a key are compared with so many at first, and only then with all others.
RANKS = (16, (1 << 31) - 1)
# Words that may be out of step in two lines of over 300 words; shorter ones allow fewer edits.
MAX_BAND = 30
# Places of lines, of some bytes each, that may be sent to every executor to fetch their texts.
WANTED_LINES = 500_000


def _segment(line: Column, length: Column, i: int, edits: int, shift: int = 0) -> Column:
    """Hash of what stands in ``line`` where a line of ``length`` has its segment ``i``."""
    start, end = (F.floor(length * k / (edits + 1)).cast("int") for k in (i, i + 1))
    return F.xxhash64(F.lit(i), length, F.substring(line, start + shift + 1, end - start))


def index_keys(line: Column, edits: int) -> Column:
    return F.array(*[_segment(line, F.char_length(line), i, edits) for i in range(edits + 1)])


def probe_keys(line: Column, edits: int) -> Column:
    """Keys of all segments by which a line no longer than this one can match it.

    For segment ``i``, at most ``i`` edits lie before it and ``edits - i``
    after it, which bounds how far it can have moved.
    """
    return F.array(*[
        _segment(line, F.char_length(line) - less, i, edits, shift)
        for less in range(edits + 1) for i in range(edits + 1)
        for shift in range(max(-i, less - edits + i), min(i, less + edits - i) + 1)])


def within_edits(chars_a: Column, chars_b: Column, edits: int) -> Column:
    """Whether the edit distance of two arrays of characters is at most ``edits``.

    State ``d`` has a bit for each diagonal within the band that ``d`` edits can
    reach. One step reads a character of ``a`` for all diagonals at once.
    """
    far = (1 << (2 * edits + 1)) - 1

    def step(states: Column, i: Column) -> Column:
        equal = reduce(Column.bitwiseOR, [
            F.when(F.get(chars_b, i + k - edits) == F.get(chars_a, i), 1 << k).otherwise(0)
            for k in range(2 * edits + 1)])
        after = [states[0].bitwiseAND(equal)]
        for d in range(1, edits + 1):
            after.append(states[d].bitwiseAND(equal).bitwiseOR(states[d - 1])
                         .bitwiseOR(F.shiftright(states[d - 1], 1))
                         .bitwiseOR(F.shiftleft(after[d - 1], 1)).bitwiseAND(F.lit(far)))
        return F.array(*after)

    start = F.array(*[F.lit(((2 << d) - 1) << edits & far) for d in range(edits + 1)])
    longer = F.size(chars_b) - F.size(chars_a)
    last = F.when(F.size(chars_a) == 0, start).otherwise(
        F.aggregate(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(chars_a) - 1)), start, step))[edits]
    bit = F.element_at(F.array(*[F.lit(1 << k) for k in range(2 * edits + 1)]),
                       F.least(F.greatest(longer, F.lit(-edits)), F.lit(edits)) + edits + 1)
    return (F.abs(longer) <= edits) & (last.bitwiseAND(bit) != 0)


def word_hashes(line: Column) -> Column:
    """A hash of each of the words between the spaces of a line."""
    return F.transform(F.split(line, " "), lambda w: F.xxhash64(w))


def word_count(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def word_parity(words: Column) -> Column:
    """64 bits, each telling whether an odd number of words fall on it; one edit changes two at most."""
    return F.aggregate(words, F.lit(0).cast("bigint"), lambda bits, w: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.hash(w))))


def word_edits(longer: Column, shorter: Column, band: Column, allowed: Column) -> Column:
    """Edit distance of two arrays, over the diagonals up to ``band`` (30 at most) off the main one.

    Bit ``r`` of a state stands for the row ``r - band`` below the current
    column: ``up`` and ``down`` tell where the distance rises or falls from row
    to row. A column takes a few operations on whole states. The distance is
    followed along the diagonal that ends in the last cell, where it never falls,
    and no further than to ``allowed + 1``. Up to there it is never below the true
    one, and equal to it if the words are at most ``band`` places out of step.
    """
    one = F.lit(1).cast("bigint")

    def shifted(x: Column, by: Column) -> Column:
        return F.call_function("shiftleft", x, by.cast("int"))

    full = shifted(one, 2 * band + 1) - 1
    off = F.size(longer) - F.size(shorter)

    def column(state: Column, j: Column) -> Column:
        def places(x: Column) -> Column:
            """Bits of the places at which the word stands in the band; most words stand at one at most."""
            at = F.array_position(x["words"], x["word"])
            once = F.size(F.array_remove(x["words"], x["word"])) == F.size(x["words"]) - 1
            bits = F.when(at == 0, F.lit(0).cast("bigint")).when(once, shifted(one, at - 1)).otherwise(
                F.aggregate(F.sequence(F.lit(0), F.size(x["words"]) - 1), F.lit(0).cast("bigint"), lambda bits, r: F.when(
                    F.get(x["words"], r) == x["word"], bits.bitwiseOR(shifted(one, r))).otherwise(bits)))
            return shifted(bits, F.greatest(band - j, F.lit(0)))

        above = F.greatest(j - band, F.lit(0))
        equal = F.transform(F.array(F.struct(F.slice(longer, above + 1, j + band + 1 - above).alias("words"),
                                             F.get(shorter, j).alias("word"))), places)[0]

        def moved(x: Column) -> Column:
            same = ((x["equal"].bitwiseAND(x["up"]) + x["up"]).bitwiseXOR(x["up"])
                    .bitwiseOR(x["equal"]).bitwiseOR(x["down"]).bitwiseAND(full))
            right = x["down"].bitwiseOR(full - same.bitwiseOR(x["up"]))
            below = F.shiftright(same, 1)
            return F.struct(
                same.bitwiseAND(x["up"]).bitwiseOR(full - below.bitwiseOR(right)).alias("up"),
                below.bitwiseAND(right).alias("down"),
                (x["edits"] + 1 - F.call_function("shiftright", same, (band + off).cast("int")).bitwiseAND(one)).alias("edits"))

        return F.transform(F.array(F.struct(equal.alias("equal"), state["up"].alias("up"), state["down"].alias("down"),
                                            state["edits"].alias("edits"))), moved)[0]

    start = F.struct((full - (shifted(one, band) - 1)).alias("up"), F.lit(0).cast("bigint").alias("down"),
                     off.cast("bigint").alias("edits"))
    return F.aggregate(F.sequence(F.lit(0), F.size(shorter) - 1), start, lambda state, j: F.when(
        state["edits"] > allowed, state).otherwise(column(state, j)))["edits"]


def edits_within(longer: Column, shorter: Column, allowed: Column) -> Column:
    """``word_edits`` if they are ``allowed``, else any larger number; the costly distance is only taken in doubt."""
    off = F.size(longer) - F.size(shorter)
    # Words left out and words added differ by ``off`` in number, so neither are more than this.
    band = F.least(F.floor((allowed + off) / 2).cast("int"), F.lit(MAX_BAND))
    strange = F.size(F.array_except(longer, shorter))
    changed = F.size(F.filter(F.zip_with(longer, shorter, lambda x, y: x.eqNullSafe(y)), lambda same: ~same))
    return (F.when((off > F.least(allowed, F.lit(MAX_BAND))) | (strange > allowed), allowed + 1)
            .when(changed <= allowed, changed).otherwise(F.transform(F.array(band), lambda b: word_edits(longer, shorter, b, allowed))[0]))


def common_words(lines: DataFrame) -> list[int]:
    """Hashes of the most frequent words, as counted in some of the lines; they only decide which word pairs come last."""
    counted = (lines.where(F.pmod(F.xxhash64("first"), F.lit(COUNTED_LINES)) == 0)
               .select(F.explode_outer(F.split("line", " ")).alias("word"))
               .groupBy(F.xxhash64("word").alias("word")).count().where(F.col("count") >= COMMON_COUNT))
    return [r["word"] for r in counted.orderBy(F.desc("count"), "word").limit(MOST_COMMON).collect()]


def pair_keys(words: Column, edits: Column, common: list[int]) -> Column:
    """The first ``2 * edits + 1`` of a line's pairs of neighbouring words, in an order that all lines share.

    An edit changes two pairs at most; the last word makes one with the end. So
    of two lines within ``edits``, no more than twice as many pairs of either
    come before the first one they share. Pairs with a ``common`` word come
    later, and those of two such words last, which keeps lines with a common
    phrase apart.
    """
    # The sign tells rare words, and the two high bits of a pair how many of them it has.
    marked = F.transform(words, lambda w: F.when(w.isin(common), w.bitwiseAND(F.lit(LAST_LONG))).otherwise(
        w.bitwiseOR(F.lit(-LAST_LONG - 1)))) if common else words
    pairs = F.transform(F.array(marked), lambda m: F.zip_with(m, F.array_append(F.slice(m, 2, F.size(m)), F.lit(0).cast("bigint")), lambda a, b: (
        F.shiftrightunsigned(F.xxhash64(a, b), 2) + (F.shiftright(a, 63) + F.shiftright(b, 63)) * F.lit(1 << 62))))[0]
    return F.array_distinct(F.slice(F.sort_array(pairs), 1, (2 * edits + 1).cast("int")))


def changed_in_words(distinct: DataFrame, words_per_edit: int) -> DataFrame:
    """``first``, the place of every line that differs from an earlier one in at most one of ``words_per_edit`` words.

    ``distinct`` has ``first`` and ``line``, the place and text of every
    distinct line. A line is compared with the first line at one of its keys, and
    only while none is near with more and more of the others. So many copies of
    one line cost little more than their number.
    """
    distinct = distinct.where(word_count(F.col("line")) >= words_per_edit).select("first", "line")
    common, words = common_words(distinct), F.col("words")
    # Each line's columns are made before its keys are dealt to rows.
    keyed = (distinct.select("first.*", word_hashes(F.col("line")).alias("words"))
             .select("doc_id", "line_no", F.size(words).alias("n"), word_parity(words).alias("parity"),
                     pair_keys(words, F.floor(F.size(words) / words_per_edit), common).alias("keys"))
             .select("doc_id", "line_no", "n", "parity", F.explode_outer("keys").alias("key")))
    by_key = Window.partitionBy("key")
    line = F.struct("doc_id", "line_no", "n", "parity")
    shared = materialize(
        keyed.withColumn("lines", F.count("*").over(by_key)).where("lines > 1")
        .select("key", line.alias("late"), F.row_number().over(by_key.orderBy("doc_id", "line_no")).alias("rank"),
                F.first(line).over(by_key.orderBy("doc_id", "line_no")).alias("early")))

    def place(line: str) -> Column:
        return F.struct(F.col(line)["doc_id"].alias("doc_id"), F.col(line)["line_no"].alias("line_no"))

    allowed = F.floor(F.least("early.n", "late.n") / words_per_edit).cast("int")
    alike = ((place("early") < place("late")) & (F.abs(F.col("early.n") - F.col("late.n")) <= allowed)
             & (F.bit_count(F.col("early.parity").bitwiseXOR(F.col("late.parity"))) <= 2 * allowed))

    def near(met: DataFrame) -> DataFrame:
        """Of pairs of lines ``early`` and ``late``, the late ones that are near."""
        wanted = bounded_broadcast(met.select(F.explode(F.array("early", "late")).alias("place")).distinct(), WANTED_LINES)
        words = materialize(distinct.join(wanted, F.col("first") == F.col("place"), "left_semi")
                            .select("first", word_hashes(F.col("line")).alias("words")))
        both = (met.join(words.toDF("early", "a"), "early").join(words.toDF("late", "b"), "late")
                .select("late", "allowed", F.array_sort(F.array(*[
                    F.struct((-F.size(c)).alias("n"), F.col(c).alias("words")) for c in ("a", "b")])).alias("lines")))
        # Bound to a variable, so that the plan holds each line once.
        edits = F.transform(F.array(F.struct("allowed", F.col("lines")[0]["words"].alias("a"), F.col("lines")[1]["words"].alias("b"))),
                            lambda x: edits_within(x["a"], x["b"], x["allowed"]))[0]
        return materialize(materialize(both.select("late", "allowed", edits.alias("edits"))).where("edits <= allowed")
                           .select(F.col("late").alias("first")).distinct())

    # The first line at most of the keys is the likeliest.
    heads = (shared.where(alike).groupBy(place("late").alias("late"), place("early").alias("early"), allowed.alias("allowed")).count()
             .groupBy("late").agg(F.max_by(F.struct("early", "allowed"), F.struct("count", "early")).alias("best"))
             .select("late", "best.*"))
    found, above = near(materialize(heads)), 0
    for upto in RANKS:
        earlier = shared.where((F.col("rank") > above) & (F.col("rank") <= upto)).select("key", F.col("late").alias("early"))
        rest = (shared.where(F.col("rank") > above + 1).withColumn("first", place("late"))
                .join(bounded_broadcast(found, WANTED_LINES), "first", "left_anti").select("key", "late"))
        met = materialize(earlier.join(rest, "key").where(alike).select(
            place("early").alias("early"), place("late").alias("late"), allowed.alias("allowed")).distinct())
        if not met.isEmpty():
            found = materialize(found.union(near(met)))
        above = upto
    return found


def text_lines(docs: DataFrame) -> DataFrame:
    """Every line with a visible character: its place, text and 128-bit id."""
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
            .select(F.struct("doc_id", "line_no").alias("place"), "line",
                    F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")).alias("id")))


def repeated_lines(docs: DataFrame, edits: int = 1, min_chars: int = 20, words_per_edit: int = 10) -> DataFrame:
    """``doc_id``, ``n_lines`` and ``repeated``: the numbers of its lines that repeat an earlier one.

    Earlier is by ``doc_id``, then by line. Lines are numbered from 0 at every
    line feed; blank ones never count. Lines of fewer than ``min_chars``
    characters must be equal, longer ones may differ in ``edits`` characters.
    Lines may also differ in one word (changed, added or left out) for every
    ``words_per_edit`` (4 or more) words of the shorter one.
    ``docs`` needs ``doc_id`` and ``text``. Null and blank texts have no lines;
    rows that repeat a ``doc_id`` are taken for one document.
    """
    docs = docs.select("doc_id", "text")
    lines = text_lines(docs)
    distinct = materialize(lines.groupBy("id").agg(
        F.min("place").alias("first"), F.any_value("line").alias("line"), F.count("*").alias("n")))

    # A changed character changes two words at most, so lines that allow enough changed words need no other keys.
    line = F.col("line")
    short = distinct.where((F.char_length(line) >= min_chars) & (word_count(line) <= (2 * words_per_edit + 1) * edits))
    counts = F.array(*[F.octet_length(line) - F.octet_length(F.replace(line, F.lit(x), F.lit(""))) for x in COUNTED])
    index = short.select(F.col("id").alias("id_a"), F.col("first").alias("first_a"), counts.alias("counts_a"),
                         F.explode(index_keys(line, edits)).alias("key_a"))
    probe = short.select(F.col("id").alias("id_b"), F.col("first").alias("first_b"), counts.alias("counts_b"),
                         F.explode(probe_keys(line, edits)).alias("key_b"))
    alike = [F.abs(F.col("counts_a")[k] - F.col("counts_b")[k]) <= edits for k in range(len(COUNTED))]
    meet = reduce(Column.__and__, alike, (F.col("key_a") == F.col("key_b")) & (F.col("id_a") != F.col("id_b")))
    a_first = F.col("first_a") < F.col("first_b")
    pairs = materialize(index.join(probe, meet).select(
        F.when(a_first, F.col("id_a")).otherwise(F.col("id_b")).alias("early"),
        F.when(a_first, F.col("id_b")).otherwise(F.col("id_a")).alias("late")).distinct())
    met = bounded_broadcast(pairs.select(F.explode(F.array("early", "late")).alias("id")).distinct())
    texts = materialize(distinct.join(met, "id", "left_semi")
                        .select("id", F.split("line", "").alias("chars")))  # stored, as every step reads them
    near = materialize(
        pairs.join(texts.toDF("early", "early_chars"), "early").join(texts.toDF("late", "late_chars"), "late")
        .where(within_edits(F.col("early_chars"), F.col("late_chars"), edits)).select(F.col("late").alias("id")).distinct())
    changed = changed_in_words(distinct, words_per_edit).join(distinct.select("first", "id"), "first").select("id")
    near = materialize(near.union(changed).distinct())

    told = bounded_broadcast(materialize(
        distinct.join(near.select("id", F.lit(True).alias("near")), "id", "left")
        .where("n > 1 or near").select("id", "first", F.coalesce("near", F.lit(False)).alias("near"))))
    by_doc = (lines.select("id", "place").join(told, "id", "left")
              .select("place.*", F.coalesce(F.col("near") | (F.col("place") != F.col("first")), F.lit(False)).alias("again"))
              .groupBy("doc_id").agg(F.countDistinct("line_no").alias("n_lines"),
                                     F.sort_array(F.collect_set(F.when(F.col("again"), F.col("line_no")))).alias("repeated")))
    none = F.array().cast("array<int>")
    return docs.select("doc_id").join(by_doc, "doc_id", "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("repeated", none).alias("repeated"))


def without_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with the lines that ``repeated_lines`` found taken out of ``text``."""
    found = repeated.where(F.size("repeated") > 0).select(F.col("doc_id").alias("id"), "repeated").distinct()
    kept = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("repeated", i))
    text = F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return (docs.select(F.struct("*").alias("row")).join(found, F.col("row.doc_id") == F.col("id"), "left")
            .select(F.col("row").withField("text", text).alias("row")).select("row.*"))
