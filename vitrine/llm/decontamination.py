"""Detect benchmark items in documents, even if numbers, names or units were changed. No Python runs on executors.

1. Tokenise each text. Every token has a lower-case value and a shape: a typed placeholder (a slot) for numbers,
   names and units, or the value itself for any other word. The sequence of shapes is the text's template.
2. Join documents to items on hashed windows (n-grams) of shapes. Windows of values are joined too, so that case
   changes cannot hide a copy. A window shared by many templates maps only to the first of them, so common
   instructions don't cause join fan-out. Every other passage is indexed by its own rarest window.
3. Each hit aligns an item with an offset in a document. Verify the alignment token by token.
4. If a shared window is not part of any leak found so far, compare that position with every other item containing
   the window. The pruning in step 2 therefore saves work but never causes a document to be reported as clean.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_repeat,
    arrays_zip,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    contains,
    count,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from vitrine.functions.arrays import sub_array
from vitrine.llm.corpus import ROW_KEY, with_row_key, exclude_rows
from vitrine.operators.joins import BROADCAST_KEYS, broadcast_if_small, lookup_join
from vitrine.scratch import store

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
VERBATIM = "verbatim"
REPARAMETERISED = "reparameterised"
INCONSISTENT = "inconsistent"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency and proportion: those with a regular -s plural, then all other forms.
_REGULAR_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram tonne ton ounce pound lb milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro peso rupee degree
""".split()
_OTHER_UNITS = "mm cm m km ft foot feet inch inches mph mg g kg oz ml l sec min h hr yen percent $ € £ ¥ % °".split()
UNITS = [*_REGULAR_UNITS, *(f"{unit}s" for unit in _REGULAR_UNITS), *_OTHER_UNITS]

# In scripts written without spaces, each letter plus its combining marks is one token.
_UNSPACED_SCRIPTS = "".join(
    rf"\p{{Is{script}}}"
    for script in "Han Hiragana Katakana Thai Lao Khmer Myanmar".split()
)
_UNSPACED_LETTER = rf"[\p{{L}}&&[{_UNSPACED_SCRIPTS}ーｰ]]"
# The Latin alternative is only a fast path: Unicode script lookups are slow.
_WORD = rf"(?:[a-zA-Z]++|(?=[\p{{L}}\p{{M}}])(?!{_UNSPACED_LETTER}).)++"
_TOKEN = "|".join(
    [_WORD, _UNSPACED_LETTER + r"\p{M}*+", r"\p{N}++(?:[.,]\p{N}++)*+", "[$€£¥%°]"]
)
_CAPITALISED = r"^\p{Lu}\p{M}*\p{Ll}"

# Long items are split into overlapping segments to bound the cost of each alignment.
_SEGMENT_TOKENS = 512
_MAX_BLOOM_FILTER_WORDS = 1 << 21

# A document with very many candidate alignments is split across rows of at most this many.
_CANDIDATES_PER_ROW = 4096

# Anchor columns, in tie-breaking order.
_ANCHOR_COLUMNS = ("length", "template", "item", "item_at", "key")

# Matches each 1 in a run of four or more in a 0/1 token match mask. Shorter runs occur by chance.
_IN_RUN_OF_FOUR = "1(?=111)|(?<=1)1(?=11)|(?<=11)1(?=1)|(?<=111)1"


@dataclass(frozen=True)
class MatchConfig:
    """Lengths in tokens: n-gram size (``window``), minimum match (``evidence``) and minimum item (``shortest``).

    Items shorter than ``evidence`` must match in full. Items shorter than ``shortest`` are skipped, as such phrases
    are too common to indicate contamination. In scripts without spaces, such as Chinese and Thai, a token is a letter.
    """

    window: int = 8
    evidence: int = 13
    shortest: int = 5

    def __post_init__(self):
        if not 0 < self.shortest <= self.window <= self.evidence:
            raise ValueError(
                "The lengths must be positive and in the order shortest, window, evidence"
            )


def with_template(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with token ``values`` and ``shapes``. Capitalised words are treated as names."""

    def token_shape(token: Column, value: Column) -> Column:
        return (
            when(value.isin(UNITS), UNIT)
            .when(value.isin(NUMBER_WORDS), NUMBER)
            .when(~token.rlike(r"^[\p{Lu}\p{N}]"), value)
            .when(token.rlike(_CAPITALISED), NAME)
            .when(token.rlike(r"^\p{N}"), NUMBER)
            .otherwise(value)
        )

    return (
        df.withColumn(
            "tokens", regexp_extract_all(coalesce("text", lit("")), lit(_TOKEN), 0)
        )
        .withColumn("values", transform("tokens", lambda token: lower(token)))
        .withColumn("shapes", zip_with("tokens", "values", token_shape))
        .drop("text", "tokens")
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find where documents match items of ``benchmark``, which must have ``item_id`` and ``text`` columns.

    Returns ``ROW_KEY``, ``item_id``, the token ``offset`` at which the item would start in the document, the
    ``matched_tokens`` and ``changed_slots`` counts, and a ``verdict``:

    - ``verbatim``: ``evidence`` consecutive tokens equal the item's, ignoring case and punctuation.
    - ``reparameterised``: at least ``evidence`` tokens match the template, half or more of them are unchanged, and
      the slot mapping is consistent: a repeated value always has the same replacement and distinct names stay distinct.
    - ``inconsistent``: the template matches but the slot mapping is inconsistent, so this is a different question.

    Null and empty texts never match. Duplicate items are reported under the smallest id, and a passage shared by
    several items is reported for at least one of them. Items of many hundred tokens are matched in segments, each
    reported in its own row.
    """
    items = store(_prepare_benchmark_items(benchmark, config))
    windows = store(_build_item_windows(items, config))
    alignments = store(
        _find_candidate_alignments(docs, items, store(_select_anchors(windows)), config)
    )
    compared = store(
        _compare_alignments(docs, items, alignments.drop("shared_hits"), config)
    )
    remaining = store(_find_remaining_alignments(alignments, compared, windows))
    if not remaining.isEmpty():
        compared = compared.union(
            store(
                _compare_alignments(docs, items, remaining, config).filter(
                    col("verdict").isNotNull()
                )
            )
        )
    offset = (col("offset") - col("segment_start")).alias("offset")
    matches = compared.filter(col("verdict").isNotNull())
    return matches.select(
        *ROW_KEY, "item_id", offset, "matched_tokens", "changed_slots", "verdict"
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched ``item_ids`` and best match.

    The best match is the longest one. Its ``verdict``, ``matched_tokens`` and ``changed_slots`` are null for clean
    rows. Each row is evaluated on its own text, even if it is a duplicate or has a null id. Null and empty texts are
    clean, as is every row if the benchmark is empty. Other columns are ignored.
    """
    best_match = F.max(struct("matched_tokens", "verdict", "changed_slots"))
    leaks_by_doc = _find_leaks(docs, benchmark, config).groupBy(*ROW_KEY)
    summary = leaks_by_doc.agg(
        sort_array(collect_set("item_id")).alias("item_ids"), best_match.alias("best")
    )
    return lookup_join(
        with_row_key(docs).select(*ROW_KEY), summary, ROW_KEY, match_nulls=True
    ).select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "best.verdict",
        "best.matched_tokens",
        "best.changed_slots",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``contamination_report`` flags as contaminated, keeping all columns."""
    return exclude_rows(docs, _find_leaks(docs, benchmark, config).select(*ROW_KEY))


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    return find_benchmark_matches(docs, benchmark, config).filter(
        col("verdict") != INCONSISTENT
    )


def _is_slot(shape: Column) -> Column:
    return shape.isin(NUMBER, NAME, UNIT)


def _window_hash(tokens_col: str, width: int) -> Column:
    """Hash the ``width`` tokens starting at ``at``. Equivalent to hashing the slice, without materialising it."""
    return xxhash64(*[get(tokens_col, col("at") + i) for i in range(width)])


def _prepare_benchmark_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Tokenise, segment and deduplicate the benchmark items.

    Items with the same ``template`` and ``pattern`` differ only by a consistent slot substitution.
    """
    token_count = F.size("values")
    overlap = 2 * config.evidence

    def build_segment(start: Column) -> Column:
        length = least(token_count - start, lit(_SEGMENT_TOKENS + overlap))
        token_slices = [
            sub_array(name, start + 1, length).alias(name)
            for name in ("shapes", "values")
        ]
        return struct(start.alias("segment_start"), *token_slices)

    starts = sequence(
        lit(0), greatest(token_count - overlap, lit(0)), lit(_SEGMENT_TOKENS)
    )
    templated = with_template(benchmark.select("item_id", "text"))
    segments = templated.select("item_id", inline(transform(starts, build_segment)))
    origin = F.min(struct("item_id", "segment_start")).alias("origin")
    deduplicated = (
        segments.groupBy("shapes", "values")
        .agg(origin)
        .select("shapes", "values", "origin.*")
    )
    first_occurrences = transform(
        "values", lambda value: array_position("values", value)
    )
    return deduplicated.filter(F.size("values") >= config.shortest).withColumns(
        {
            "item": xxhash64("shapes", "values"),
            "template": xxhash64("shapes"),
            "pattern": xxhash64(first_occurrences),
            "length": F.size("values"),
        }
    )


def _build_item_windows(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each value and shape window's join ``key``, its position ``item_at`` and the ``passages`` containing it.

    A passage is the hash of a token run long enough to count as a match, or of a whole template and its pattern.
    """
    length = col("length")
    width = when(length >= config.window, config.window).otherwise(config.shortest)
    min_match_length = least(length, lit(config.evidence))
    position = col("item_at")

    def explode_windows(tokens_col: str) -> DataFrame:
        def hash_ngrams(size: Column) -> Column:
            return transform(
                sequence(lit(0), length - size),
                lambda i: xxhash64(F.slice(tokens_col, i + 1, size)),
            )

        first_passage = greatest(position + width - min_match_length, lit(0))
        hashed = items.withColumn("passages", hash_ngrams(min_match_length))
        exploded = hashed.select(
            "*", posexplode(hash_ngrams(width)).alias("item_at", "key")
        )
        return exploded.withColumn(
            "passages",
            F.slice("passages", first_passage + 1, position - first_passage + 1),
        )

    has_enough_literals = (
        F.size(F.filter(F.slice("shapes", position + 1, width), _is_slot))
        <= width * 0.75
    )
    passages_with_template = array_append("passages", xxhash64("template", "pattern"))
    shape_windows = (
        explode_windows("shapes")
        .filter(has_enough_literals)
        .withColumn("passages", passages_with_template)
    )
    return (
        explode_windows("values")
        .union(shape_windows)
        .select(*_ANCHOR_COLUMNS, "pattern", "passages")
    )


def _select_anchors(windows: DataFrame) -> DataFrame:
    """Select representative items for each window ``key``, with the window's position and an ``is_shared`` flag.

    A key maps to its shortest template, once per slot pattern, and to one item for each passage whose rarest window
    it is.
    """
    key_stats = windows.groupBy("key").agg(
        min_by("template", struct("length", "template")).alias("owner"),
        count("*").alias("uses"),
        (F.min(struct("item", "item_at")) != F.max(struct("item", "item_at"))).alias(
            "is_shared"
        ),
    )
    with_stats = lookup_join(windows, key_stats, ["key"], "inner")
    rarest = F.min(struct("uses", *_ANCHOR_COLUMNS, "is_shared")).alias("rarest")
    template_anchors = (
        with_stats.filter(col("template") == col("owner"))
        .groupBy("key", "pattern")
        .agg(rarest)
    )
    passage_anchors = (
        with_stats.withColumn("passage", explode("passages"))
        .groupBy("passage")
        .agg(rarest)
    )
    return (
        template_anchors.select("rarest.*")
        .union(passage_anchors.select("rarest.*"))
        .drop("uses")
        .distinct()
    )


def _find_candidate_alignments(
    docs: DataFrame, items: DataFrame, anchors: DataFrame, config: MatchConfig
) -> DataFrame:
    """Collect the candidate alignments of each document with a hit as ``places`` (``item``, ``offset``, ``length``).

    ``shared_hits`` holds the position ``at`` and ``key`` of each hit whose window occurs more than once in the items.
    """
    has_short_items = not items.filter(col("length") < config.window).isEmpty()
    widths = (config.window, config.shortest) if has_short_items else (config.window,)
    keys = array(
        *[
            _window_hash(tokens_col, width)
            for tokens_col in ("shapes", "values")
            for width in widths
        ]
    )

    templated = with_template(with_row_key(docs).drop("row"))
    positions = templated.select(
        "*", explode(sequence(lit(0), F.size("values"))).alias("at")
    )
    windows = positions.select(*ROW_KEY, "at", keys.alias("keys")).withColumn(
        "key", explode_outer("keys")
    )
    hits = _join_anchors(windows.drop("keys"), anchors)
    candidate = struct("item", (col("at") - col("item_at")).alias("offset"), "length")
    shared_hit = when(col("is_shared"), struct("at", "key"))
    return hits.groupBy(*ROW_KEY).agg(
        collect_set(candidate).alias("places"),
        collect_set(shared_hit).alias("shared_hits"),
    )


def _find_remaining_alignments(
    alignments: DataFrame, compared: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return the ``places`` not yet ``compared``, for all items containing a shared hit that is not part of a leak."""
    postings = windows.select("key", "item", "item_at", "length").distinct()
    hit_key = [*ROW_KEY, "at", "key"]
    alignment_key = [*ROW_KEY, "item", "offset"]

    leaks = compared.filter(col("verdict") != INCONSISTENT).select(*alignment_key)
    resolved_hits = lookup_join(leaks, postings, ["item"], "inner").withColumn(
        "at", col("offset") + col("item_at")
    )
    shared_hits = alignments.select(*ROW_KEY, inline("shared_hits"))
    unresolved_hits = lookup_join(
        shared_hits,
        resolved_hits.select(*hit_key),
        hit_key,
        "left_anti",
        match_nulls=True,
    )

    item_hits = lookup_join(unresolved_hits, postings, ["key"], "inner").withColumn(
        "offset", col("at") - col("item_at")
    )
    candidates = item_hits.select(*alignment_key, "length").distinct()
    pending = lookup_join(
        candidates,
        compared.select(*alignment_key),
        alignment_key,
        "left_anti",
        match_nulls=True,
    )
    row_number = F.row_number().over(
        Window.partitionBy(*ROW_KEY).orderBy("item", "offset")
    )
    batches = pending.withColumn(
        "batch", ceil(row_number / _CANDIDATES_PER_ROW)
    ).groupBy(*ROW_KEY, "batch")
    return batches.agg(
        collect_list(struct("item", "offset", "length")).alias("places")
    ).drop("batch")


def _join_anchors(windows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Join on ``key``. If the anchors are too large to broadcast, a Bloom filter avoids most of the shuffle."""
    anchor_count = anchors.count()
    if anchor_count <= BROADCAST_KEYS:
        return windows.join(broadcast(anchors), "key")
    word_index = pmod(
        shiftright("key", 18), lit(min(anchor_count, _MAX_BLOOM_FILTER_WORDS))
    ).alias("word")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = anchors.groupBy(word_index).agg(bit_or(bit_mask).alias("set_bits"))
    probed = windows.select("*", word_index).join(broadcast(bloom_filter), "word")
    return probed.filter(col("set_bits").bitwiseAND(bit_mask) == bit_mask).join(
        anchors, "key"
    )


def _compare_alignments(
    docs: DataFrame, items: DataFrame, alignments: DataFrame, config: MatchConfig
) -> DataFrame:
    """Compare each candidate in the ``places`` of ``alignments`` with its item, returning one classified row each."""
    candidate_keys = broadcast_if_small(alignments.select(*ROW_KEY))
    candidate_docs = lookup_join(
        with_row_key(docs).drop("row"),
        candidate_keys,
        ROW_KEY,
        "left_semi",
        match_nulls=True,
    )
    joined = lookup_join(
        candidate_docs.dropDuplicates(list(ROW_KEY)),
        alignments,
        ROW_KEY,
        "inner",
        match_nulls=True,
    )

    def align_tokens(tokens_col: str) -> Column:
        offset = col("offset")
        left_padding = greatest(-offset, lit(0))
        doc_slice = F.slice(
            tokens_col, offset + left_padding + 1, col("length") - left_padding
        )
        return concat(array_repeat(lit(""), left_padding), doc_slice)

    excerpts = (
        with_template(joined)
        .select("*", inline("places"))
        .select(
            *ROW_KEY,
            "item",
            "offset",
            align_tokens("shapes").alias("new_shape"),
            align_tokens("values").alias("new"),
        )
    )
    originals = items.withColumnsRenamed({"shapes": "shape", "values": "old"})
    return _classify_alignments(
        lookup_join(excerpts, originals, ["item"], "inner"), config
    )


def _classify_alignments(alignments: DataFrame, config: MatchConfig) -> DataFrame:
    """Compare the item's ``shape`` and ``old`` values with the document's. The verdict is null if too few match."""

    def to_mask(flags: Column) -> Column:
        return array_join(flags.cast("array<int>").cast("array<string>"), "", "0")

    same_values = zip_with("old", "new", lambda old, new: old == new)
    same_shapes = zip_with("shape", "new_shape", lambda old, new: old == new)
    value_mask = to_mask(same_values)
    template_mask = to_mask(
        zip_with(same_values, same_shapes, lambda value, shape: value | shape)
    )
    run_markers = split(regexp_replace(template_mask, _IN_RUN_OF_FOUR, "x"), "")
    pairs = arrays_zip("shape", "old", "new", run_markers.alias("mark"))
    matched = alignments.withColumn(
        "matched", F.filter(pairs, lambda pair: pair["mark"] == "x")
    )

    min_match_length = least("length", lit(config.evidence))
    matched_count = F.size("matched")
    changed_count = F.size(F.filter("matched", lambda pair: pair["old"] != pair["new"]))
    slot_verdict = when(
        _is_slot_mapping_consistent(col("matched")), REPARAMETERISED
    ).otherwise(INCONSISTENT)
    is_verbatim = contains(value_mask, repeat(lit("1"), min_match_length))
    matches_template = (matched_count >= min_match_length) & (
        2 * changed_count <= matched_count
    )
    return matched.select(
        *ROW_KEY,
        "item_id",
        "item",
        "segment_start",
        "offset",
        matched_count.alias("matched_tokens"),
        changed_count.alias("changed_slots"),
        when(is_verbatim, VERBATIM)
        .when(matches_template, slot_verdict)
        .alias("verdict"),
    )


def _is_slot_mapping_consistent(pairs: Column) -> Column:
    """Check that each ``old`` slot value maps to a single ``new`` value and that distinct names stay distinct."""

    def count_distinct(values: Column) -> Column:
        return F.size(array_distinct(values))

    slots = F.filter(pairs, lambda pair: _is_slot(pair["shape"]))
    names = F.filter(pairs, lambda pair: pair["shape"] == NAME)
    return (count_distinct(slots) == count_distinct(slots["old"])) & (
        count_distinct(names["old"]) == count_distinct(names["new"])
    )
