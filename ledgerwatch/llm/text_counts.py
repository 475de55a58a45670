"""The counts that describe the make-up of a text, as one built-in expression."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.llm.text import array_sum, bind, find_all_matches, one_based_indices

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that for it with as was on be by are this from at have not or an
    de la le et les des en un du une pour que est qui dans au sur par pas avec
    der die und den von das zu sich mit auf für nicht ist eine dem im ein als
    el y los se las del su por con no es una para al
    """.split())


def compute_text_stats(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """A struct of counts over the whole of a non-null ``text``.

    Words are the runs between ASCII white space. Lines end at ``\\n`` and count if they hold a word.

    - ``n_words``, and ``word_chars``, the code points in them;
    - ``n_symbols``, ``n_capitals`` and ``n_non_letters`` among those code points;
    - ``n_stop_words``, whatever their case, and ``n_echo_words``, equal to the word before;
    - ``n_repeat_words``, inside any 8-word window that the text holds more than once;
    - ``n_lines``, ``n_dup_lines`` (equal to an earlier one), ``n_bullet_lines``, ``n_ellipsis_lines``.
    """

    def counts(whole: Column, words: Column, lines: Column) -> Column:
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOL)),
            "n_capitals": F.regexp_count(whole, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(whole, F.lit(r"[^\p{L}\s\p{M}]")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(sorted(stop_words)))
            ),
            "n_echo_words": F.size(
                F.filter(words, lambda word, at: word == F.get(words, at - 1))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    def parts(whole: Column) -> Column:
        lines = F.filter(
            F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        )
        return F.struct(
            whole.alias("whole"),
            find_all_matches(whole, WORD).alias("words"),
            lines.alias("lines"),
        )

    return bind(
        bind(text, parts),
        lambda split: counts(split["whole"], split["words"], split["lines"]),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_ngram_words(words: Column) -> Column:
    """Distinct hashes prove that no window repeats. Only other texts sort their windows."""

    def words_from(start: Column) -> list[Column]:
        return [F.get(words, start + (step - 1)) for step in range(REPEAT_WINDOW)]

    starts = one_based_indices(F.size(words) - (REPEAT_WINDOW - 1))
    hashes = F.transform(starts, lambda start: F.xxhash64(*words_from(start)))

    def window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *words_from(start)).alias("words"), start.alias("start")
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(this: Column, at: Column) -> Column:
            return this["words"].isin(
                F.get(ordered, at - 1)["words"], F.get(ordered, at + 1)["words"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(repeated: Column) -> Column:
        def added(start: Column, at: Column) -> Column:
            return F.least(F.lit(REPEAT_WINDOW), start - F.get(repeated, at - 1))

        return array_sum(F.transform(repeated, added))

    exact = bind(
        bind(F.sort_array(F.transform(starts, window)), repeated_starts), covered
    )
    return F.when(F.size(F.array_distinct(hashes)) == F.size(starts), 0).otherwise(
        exact
    )
