"""Counts that describe a text, for quality rules to vote on. All are native expressions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    col,
    concat_ws,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    right,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from viewmart.llm.arrays import flat_map, indices

REPEAT_WINDOW = 3

# The commonest function words of English, French, German and Spanish, one language to a line.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by this are from have
    le la les de des du et un une en est que qui dans pour sur au pas
    der die das und ist ein eine zu von mit den nicht sich auf für
    el los las y del se por con para no es una lo
""".split()

# English words of personal abuse.
INSULTS = """
    asshole bastard bitch clown cretin dimwit disgusting dumbass halfwit idiot idiots imbecile
    jackass jerk loser losers moron morons pathetic scum scumbag stupid trash vermin worthless
""".split()


def with_text_signals(texts: DataFrame) -> DataFrame:
    """Replace the non-null column ``text`` by counts over the whole of it.

    A word is a run of anything but ASCII white space.

    * ``n_words``, ``n_distinct_words``, ``n_stop_words``, ``word_chars``
    * ``n_repeat_words``: words in three-word windows that occur more than once
    * ``n_capitals``, ``n_non_letters`` and ``n_symbols``, which are those of ``#*$%&|<>``
    * ``n_mark_runs`` such as ``!!`` or ``###``, and ``n_lone_symbols`` that stand as a word
    * ``n_lines`` with a word, ``n_dup_lines`` equal to an earlier one, and ``n_ended_lines``
      that end as a sentence does
    * ``n_insults``, ``n_distinct_insults``
    """
    text, words, lines, marks, insults = map(
        col, ("text", "words", "lines", "marks", "insults")
    )
    spaced = reduce(
        lambda left, space: replace(left, lit(space), lit(" ")), "\t\n\x0b\x0c\r", text
    )
    parts = {
        "words": array_remove(split(spaced, " "), ""),
        "lines": F.filter(
            split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ),
        # Patterns are slow, so they run on the small part of a text that can match them.
        "marks": regexp_replace(text, "[a-z ]+", " "),
    }
    counts = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        "word_chars": length(concat_ws("", words)),
        "n_repeat_words": size("repeated"),
        "n_capitals": regexp_count(marks, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(marks, lit(r"[!-@\[-`{-~]")),
        "n_symbols": sum(_count_occurrences(marks, symbol) for symbol in "#*$%&|<>"),
        "n_mark_runs": sum(_count_occurrences(marks, 2 * mark) for mark in "!?#*$%&|~"),
        "n_lone_symbols": sum(
            _count_occurrences(marks, f" {symbol} ") for symbol in "|*>·•"
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_ended_lines": size(F.filter(lines, _ends_sentence)),
        "n_insults": size(insults),
        "n_distinct_insults": size(array_distinct(insults)),
    }
    return _with_repeated_positions(
        texts.withColumns(parts).withColumn("insults", _extract_insults(words))
    ).select(
        *texts.drop("text").columns,
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def _count_occurrences(text: Column, part: str) -> Column:
    lost = octet_length(text) - octet_length(replace(text, lit(part), lit("")))
    return lost / len(part.encode())


def _ends_sentence(line: Column) -> Column:
    return right(rtrim(line), lit(3)).rlike("[.!?。…][\"'”»)\r]*$")


def _extract_insults(words: Column) -> Column:
    cased = [
        form for insult in INSULTS for form in (insult, insult.title(), insult.upper())
    ]
    spellings = [form + mark for form in cased for mark in ("", ".", ",", "!", "?")]
    found = F.filter(words, lambda word: word.isin(spellings))
    return transform(found, lambda word: lower(btrim(word, lit(".,!?"))))


def _with_repeated_positions(rows: DataFrame) -> DataFrame:
    """Add ``repeated``: the positions of the ``words`` in windows that occur twice or more.

    Sorting integers is cheap, so windows are first sorted as a 32-bit hash with their position
    below it. The few whose hash recurs are then compared by their words.
    """

    def window(start: Column) -> list[Column]:
        return [col("words")[start + step] for step in range(REPEAT_WINDOW)]

    def spelled(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    hashed = transform(
        indices(size("words") - (REPEAT_WINDOW - 1)),
        lambda start: shiftleft(xxhash64(*window(start)), 32).bitwiseOR(start),
    )
    suspects = _filter_adjacent_duplicates(
        col("hashed"), lambda entry: shiftright(entry, 32)
    )
    covered = flat_map(
        _filter_adjacent_duplicates(col("suspects"), lambda entry: entry["words"]),
        lambda entry: sequence(entry["start"], entry["start"] + (REPEAT_WINDOW - 1)),
    )
    return (
        rows.withColumn("hashed", sort_array(hashed))
        .withColumn("suspects", sort_array(transform(suspects, spelled)))
        .withColumn("repeated", array_distinct(covered))
    )


def _filter_adjacent_duplicates(
    ordered: Column, leading_part: Callable[[Column], Column]
) -> Column:
    """The entries of a sorted array that share the part by which they sort with a neighbour."""

    def has_equal(entry: Column, at: Column) -> Column:
        return leading_part(entry).isin(
            *(leading_part(get(ordered, at + step)) for step in (-1, 1))
        )

    return F.filter(ordered, has_equal)
