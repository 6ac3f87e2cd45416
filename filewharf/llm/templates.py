"""Tokenize text into two variants: lowercased words, and a template in which some words become typed placeholders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Slot types. Every other position in a variant holds the hash of its word.
NUMBER, NAME, UNIT, PRONOUN = 1, 2, 3, 4

# English number words, unit spellings, pronouns that change when a name is substituted, and words that are not
# names even when capitalised.
_ONES = "one two three four five six seven eight nine".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_SCALES = "hundred thousand million billion".split()
_TEENS = "zero ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
NUMBER_WORDS = [*_ONES, *_TEENS, *_TENS, *_SCALES]
_UNIT_SPELLINGS = """
    mm/millimeter/millimetre cm/centimeter/centimetre meter/metre km/kilometer/kilometre
    inch/inches foot/feet yard mile mph kph acre hectare mg/milligram gram kg/kilogram ounce/oz pound/lb/£ ton/tonne
    ml liter/litre gallon pint quart cup second minute hour day week month year
    dollar/$ cent euro/€ yen/¥ rupee percent/% degree watt volt joule calorie byte kb mb gb
""".split()
PRONOUNS = "he she him his her hers himself herself".split()
COMMON_WORDS = """
    an the this that these those each every all some there it its they we you their our your
    what which who whom whose when where why how if then so but and or not after before while since because
    in on at of for from to with by as is are was were do does did has have had can could will would should
    find calculate compute determine solve suppose assume given let consider explain choose answer question
""".split()

# Map each singular and plural unit spelling to its canonical form.
UNITS = {
    spelling + suffix: spellings.partition("/")[0]
    for spellings in _UNIT_SPELLINGS
    for spelling in spellings.split("/")
    for suffix in ("", "s")
}
_NON_NAME_WORDS = [*NUMBER_WORDS, *UNITS, *PRONOUNS, *COMMON_WORDS]

# Kana and ideographs are written without spaces, so each character counts as a word.
_CJK_RANGES = r"\u3040-\u30ff\u4e00-\u9fff"
_LETTER = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]"
# Fast path: the JVM regex engine checks enumerated Latin-1 characters in one step, but Unicode classes take many.
_LETTERS = (
    f"(?:[{''.join(filter(str.isalpha, map(chr, range(256))))}]++|(?![ -@]){_LETTER})++"
)
_DIGITS = "[0-9]++(?:[.,][0-9]++)*+"
WORD = f"{_LETTERS}|{_DIGITS}|[{_CJK_RANGES}$€£¥%]"
# Line, sentence and label terminators. Punctuation inside 1.5, 12:30 and example.org does not match.
_SENTENCE_BOUNDARY = r"[\v!?…。！？：؟।]|[.:](?![\p{Ll}0-9])"


def _word_alternation(words: list[str]) -> str:
    return f"(?i:{'|'.join(filter(str.isalpha, words))})(?!{_LETTER})"


# A slot can span multiple words: "Mary Ann", "twenty-five", "3 million".
_CAPITALISED = r"\p{Lu}\p{Ll}"
_NAME_WORD = f"(?={_CAPITALISED})(?!{_word_alternation(_NON_NAME_WORDS)}){_LETTER}++"
_MULTI_WORD_NAME = (
    f"(?={_CAPITALISED}{_LETTER}*+[ -]{_CAPITALISED}){_NAME_WORD}(?:[ -]{_NAME_WORD})++"
)
_COMPOUND_NUMBER = f"{_word_alternation(_TENS)}[ -]{_word_alternation(_ONES)}"
_SCALED_NUMBER = f"(?:{_COMPOUND_NUMBER}|{_DIGITS}|{_word_alternation(NUMBER_WORDS)})(?: {_word_alternation(_SCALES)})*+"
# A three-letter prefix check rejects most words before the number word alternation is tried.
_NUMBER_WORD_PREFIX = "".join(
    f"[{''.join(sorted({word[n] for word in NUMBER_WORDS}))}]" for n in range(3)
)
_TOKEN = (
    f"{_MULTI_WORD_NAME}|(?=[0-9]|(?i:{_NUMBER_WORD_PREFIX})){_SCALED_NUMBER}|{WORD}"
)


def normalize_slot_value(token: Column) -> Column:
    """Lowercase a slot value and map unit spellings to their canonical form."""
    canonical_units = F.map_from_arrays(F.lit(list(UNITS)), F.lit(list(UNITS.values())))
    return F.coalesce(canonical_units[F.lower(token)], F.lower(token))


def _classify_slot(token: Column, lowered: Column) -> Column:
    first_word = F.substring_index(F.substring_index(lowered, " ", 1), "-", 1)
    keyword_slot_type = (
        F.when(first_word.isin(NUMBER_WORDS), NUMBER)
        .when(first_word.isin(PRONOUNS), PRONOUN)
        .otherwise(UNIT)
    )
    return (
        F.when(first_word.isin(*NUMBER_WORDS, *PRONOUNS, *UNITS), keyword_slot_type)
        .when((lowered < ":") & (lowered >= "0"), NUMBER)
        .when(
            (token != lowered)
            & token.rlike(f"^{_CAPITALISED}")
            & ~lowered.isin(COMMON_WORDS),
            NAME,
        )
        .otherwise(F.xxhash64(lowered))
    )


def _edges(token: str) -> Column:
    """Return the token offset of each line or sentence boundary, using ``token`` as the token regex."""
    # Tokens capture an empty string, so a boundary's index minus the number of earlier boundaries is its token offset.
    captures = F.regexp_extract_all(
        F.concat(F.lit("\n"), "text", F.lit("\n")),
        F.lit(f"{token}|({_SENTENCE_BOUNDARY})"),
        1,
    )
    boundary_positions = F.array_compact(
        F.transform(captures, lambda capture, position: F.when(capture != "", position))
    )
    return F.array_distinct(
        F.transform(boundary_positions, lambda position, i: position - i)
    )


def tokenize_variants(texts: DataFrame) -> DataFrame:
    """Explode each ``text`` into two variant rows with ``is_template``, ``tokens``, ``slots`` and sentence ``edges``."""
    is_template = F.col("is_template")
    normalized_text = F.replace(
        F.lower(F.array_join("tokens", " ")), F.lit("-"), F.lit(" ")
    )
    tokens = F.when(is_template | (F.size("tokens") == 0), F.col("tokens")).otherwise(
        F.split(normalized_text, " ")
    )
    template_slots = F.zip_with(
        "tokens", F.transform("tokens", lambda token: F.lower(token)), _classify_slot
    )
    return (
        # Normalize ß to ss: it uppercases to SS, and lowercasing does not restore it.
        texts.withColumn("text", F.replace("text", F.lit("ß"), F.lit("ss")))
        .withColumn("tokens", F.regexp_extract_all("text", F.lit(_TOKEN), 0))
        .withColumn("is_template", F.explode(F.lit([False, True])))
        .withColumn("tokens", tokens)
        .withColumn(
            "slots",
            F.when(is_template, template_slots).otherwise(
                F.transform("tokens", lambda word: F.xxhash64(word))
            ),
        )
        .withColumn(
            "edges", F.when(is_template, _edges(_TOKEN)).otherwise(_edges(WORD))
        )
        .drop("text")
    )


def explode_windows(variants: DataFrame, starts: Column) -> DataFrame:
    """Return one row per ``length``-token window in ``starts``, with its offset as ``at`` and its hash as ``key``."""
    # Use explode_outer: Spark would infer a filter from an inner explode and tokenize the text again to evaluate it.
    windows = variants.withColumn("starts", starts).withColumn(
        "at", F.explode_outer("starts")
    )
    return windows.withColumn(
        "key", F.xxhash64("is_template", slice_window("slots"))
    ).drop("starts", "edges")


def slice_window(column_name: str) -> Column:
    return F.slice(column_name, F.col("at") + 1, F.col("length"))


def all_window_starts() -> Column:
    last_start = F.size("slots") - F.col("length")
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start))
