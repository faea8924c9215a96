"""Line-first cleaning: remove the lines that are no prose, then reject what lost too much.

Everything is one column expression per document, so there is no shuffle and no Python in a task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.llm import corpus
from starlot.llm.corpus import let

REPEAT_WINDOW = 5

# Labels of links and buttons, which fail a line that holds nothing else.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "learn more",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases of legal and technical notices, which fail a short line wherever they stand in it.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？؟।]|:\s*+$"""
_PUNCTUATION_RUN_PATTERN = r"[!?#*$%&|<>=~^]{2,}"
_MENU_SEPARATOR_PATTERN = r"\s[|>»›·•/](?=\s)"


@dataclass(frozen=True)
class LineRules:
    """When a line is removed and when a document is rejected."""

    max_runs_per_word: float = 0.3
    """Punctuation: a line needs a sentence end, and few runs such as ``!!`` or ``###``."""
    max_separators_per_word: float = 0.2
    """Navigation: a line may have only so many free-standing separators such as ``|``."""
    navigation_labels: Sequence[str] = NAVIGATION_LABELS
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    max_notice_words: int = 30
    """Boilerplate: a longer line is prose that merely mentions one of the phrases."""
    max_lost_percent: int = 40
    """Of the characters in a document's words, how many the removed lines may hold."""
    min_words: int = 10
    max_repeat_percent: int = 20
    """Of a document's words, how many may lie in five-word windows that it repeats."""


def assess(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """One row per row of ``docs``: its ``doc_id``, its measures and the verdict.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the
    text as it came; ``base_failed`` says that it is too short or too repetitive. ``n_punctuation``,
    ``n_navigation`` and ``n_boilerplate`` count the lines that each rule removed, ``lost_chars``
    the characters of their words. ``kept`` is the verdict and ``clean_text`` what remains.

    A null text counts as empty and is rejected, and a text of any length is judged whole. Repeated
    rows and null ids are judged like any other row, further columns are ignored, and no rows give
    no rows.
    """
    return docs.select("doc_id", _assessment(rules))


def clean(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The rows that ``assess`` keeps, with all their columns and without their failing lines.

    Blank lines stay, so a text without a failing line comes back unchanged.
    """
    assessed = docs.select(corpus.pack_row(), _assessment(rules))
    return corpus.unpack_rows(assessed.filter("kept"), text=F.col("clean_text"))


def _assessment(rules: LineRules) -> Column:
    """The result's columns. As a generator, it is not computed again for a filter on them."""

    def verdict(base: Column, lines: Column) -> Column:
        too_repetitive = (
            100 * base.n_repeat_words > rules.max_repeat_percent * base.n_words
        )
        base_failed = (base.n_words < rules.min_words) | too_repetitive
        lost_too_much = (
            100 * lines.lost_chars > rules.max_lost_percent * base.word_chars
        )
        measures = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        removals = (
            "n_punctuation",
            "n_navigation",
            "n_boilerplate",
            "lost_chars",
            "clean_text",
        )
        return F.struct(
            *[base[name].alias(name) for name in measures],
            base_failed.alias("base_failed"),
            (~base_failed & ~lost_too_much).alias("kept"),
            *[lines[name].alias(name) for name in removals],
        )

    def of_text(text: Column, words: Column, lines: Column) -> Column:
        return let(
            verdict,
            _compute_metrics(text, words, lines),
            _summarise_removed_lines(lines, rules),
        )

    text = corpus.text()
    return F.inline(
        F.array(let(of_text, text, corpus.words(text), F.split(text, "\n")))
    )


def _compute_metrics(text: Column, words: Column, lines: Column) -> Column:
    worded_lines = F.filter(lines, lambda line: line.rlike(corpus.WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(_count_duplicates, worded_lines),
        "n_repeat_words": _count_words_in_repeated_ngrams(words),
    }
    return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Sorting brings equal windows together; their starts, sorted again, give the words covered."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            before = F.get(ordered, i - 1).window
            after = F.get(ordered, i + 1).window
            return (entry.window == before) | (entry.window == after)

        return F.sort_array(F.filter(ordered, has_twin).start)

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return F.aggregate(
            gaps, F.lit(0), lambda n, gap: n + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    def of_windows(windows: Column) -> Column:
        placed = F.transform(
            windows, lambda x, i: F.struct(x.alias("window"), i.alias("start"))
        )
        starts = let(repeated_starts, F.sort_array(placed))
        return F.when(_count_duplicates(windows) > 0, let(covered, starts)).otherwise(0)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW),
        lambda start: F.concat_ws(
            " ", *[words[start + i] for i in range(REPEAT_WINDOW)]
        ),
    )
    return F.when(F.size(words) > REPEAT_WINDOW, let(of_windows, windows)).otherwise(0)


def _summarise_removed_lines(lines: Column, rules: LineRules) -> Column:
    def summary(faults: Column) -> Column:
        def removed_by(rule: str) -> Column:
            return F.size(F.filter(faults, lambda fault: fault == rule)).cast("long")

        failing = F.filter(lines, lambda _, i: faults[i].isNotNull())
        passing = F.filter(lines, lambda _, i: faults[i].isNull())
        lost = F.regexp_replace(
            F.array_join(failing, ""), corpus.WHITESPACE_PATTERN, ""
        )
        return F.struct(
            *[
                removed_by(x).alias(f"n_{x}")
                for x in ("punctuation", "navigation", "boilerplate")
            ],
            F.length(lost).cast("long").alias("lost_chars"),
            F.array_join(passing, "\n").alias("clean_text"),
        )

    return let(
        summary, F.transform(lines, lambda line: _first_failed_rule(line, rules))
    )


def _first_failed_rule(line: Column, rules: LineRules) -> Column:
    """The name of the first rule that ``line`` fails, or null."""

    def given(n_words: Column) -> Column:
        def too_often(pattern: str, per_word: float) -> Column:
            return F.regexp_count(line, F.lit(pattern)) > per_word * n_words

        is_label = line.rlike(
            rf"(?iu)^\P{{L}}*+{_build_phrase_pattern(rules.navigation_labels)}\P{{L}}*+$"
        )
        is_menu = too_often(_MENU_SEPARATOR_PATTERN, rules.max_separators_per_word)
        has_phrase = line.rlike(
            rf"(?iu)\b{_build_phrase_pattern(rules.boilerplate_phrases)}\b"
        )
        is_noisy = too_often(_PUNCTUATION_RUN_PATTERN, rules.max_runs_per_word)
        return (
            F.when(n_words == 0, None)
            .when(is_label | is_menu, "navigation")
            .when((n_words <= rules.max_notice_words) & has_phrase, "boilerplate")
            .when(~line.rlike(_SENTENCE_END_PATTERN) | is_noisy, "punctuation")
        )

    return let(given, corpus.word_count(line))


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    return "(?:" + ("|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)") + ")"
