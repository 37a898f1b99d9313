"""Per-text skill alias matching, which runs inside Spark's Python workers.

Spark has no multi-pattern search, and one regular expression over all aliases is two to three times
slower than this Aho-Corasick scan. The module imports nothing else from the package, because it is
sent to the workers with the job.
"""

from bisect import bisect_left
from collections.abc import Iterable

import ahocorasick

# Keywords indicating that a passage lists job requirements.
REQUIREMENT_CUES = (
    "需求",
    "條件",
    "技能",
    "熟悉",
    "精通",
    "經驗",
    "requirements",
    "skills",
    "required",
    "experience",
    "familiar",
)

_WORD_CHARACTERS = frozenset("abcdefghijklmnopqrstuvwxyz0123456789")

Span = tuple[int, int]


class AliasScanner:
    """Finds all aliases and requirement cues in a text in one pass."""

    def __init__(self, aliases: Iterable[str]):
        aliases = set(aliases)
        self._automaton = ahocorasick.Automaton()
        for term in aliases.union(REQUIREMENT_CUES):
            has_han = any("\u4e00" <= character <= "\u9fff" for character in term)
            payload = (
                term,
                len(term),
                term in REQUIREMENT_CUES,
                term in aliases,
                has_han,
            )
            self._automaton.add_word(term, payload)
        self._automaton.make_automaton()

    def scan(self, text: str) -> tuple[list[tuple[str, int, int]], list[Span]]:
        """Return the (alias, start, end) mentions and the cue spans in the lowercased text.

        Chinese has no word delimiters, so aliases containing Chinese characters match anywhere.
        Others must not be adjacent to an ASCII letter or digit. Mentions of the same alias never
        overlap.
        """
        padded = f"\n{text.lower()}\n"
        mentions, cues, last_end_by_alias = [], [], {}
        for end, (term, length, is_cue, is_alias, has_han) in self._automaton.iter(
            padded
        ):
            start = end - length
            if is_cue:
                cues.append((start, end))
            if not has_han and (
                padded[end + 1] in _WORD_CHARACTERS or padded[start] in _WORD_CHARACTERS
            ):
                continue
            if is_alias and start >= last_end_by_alias.get(term, 0):
                last_end_by_alias[term] = end
                mentions.append((term, start, end))
        return mentions, cues


def cue_distance(cues: list[Span], start: int, end: int) -> int | None:
    """Return the smallest margin around a mention that covers a whole cue, or None if no cues."""
    next_idx = bisect_left(cues, (start, 0))
    nearest = cues[max(next_idx - 1, 0) : next_idx + 1]
    return min(
        (max(start - cue_start, cue_end - end, 0) for cue_start, cue_end in nearest),
        default=None,
    )
