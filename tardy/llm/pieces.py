"""Split texts into words and look their token ids up, one distinct word at a time."""

from __future__ import annotations

from collections.abc import Callable

import regex

SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A blank before anything but white space always starts a new match of SPLIT.
BEFORE_WORD = regex.compile(r" (?=\S)")
OTHER_BLANK = regex.compile(r" (?!\S)")
MAX_ENTRIES = 500_000


def sections_of(text: str) -> list[str]:
    """The text cut at blanks before words; all sections but the first lost such a blank."""
    return BEFORE_WORD.split(text) if OTHER_BLANK.search(text) else text.split(" ")


class WordTable:
    """Values of texts put together from values of their words.

    ``look_up`` gets distinct matches of SPLIT and returns one list of bytes per kind of value (ids,
    say). Values are remembered for the next texts of the task, up to MAX_ENTRIES of all kinds,
    after which the memory starts anew.
    """

    def __init__(self, look_up: Callable[[list[str]], list[list[bytes]]], kinds: int = 1):
        self.look_up = look_up
        self.after_blank: list[dict[str, bytes]] = [{} for _ in range(kinds)]
        self.plain: list[dict[str, bytes]] = [{} for _ in range(kinds)]

    def learn(self, sections: set[str], firsts: list[list[str]]) -> None:
        """Add the sections, whose leading blank counts as theirs, and the words of ``firsts``."""
        several = [(s, SPLIT.findall(" " + s)) for s in sections if not s.isalpha()]
        found = {w for _, words in several for w in words}.union(*firsts)
        spaced = {w[1:] for w in found if w[0] == " " and len(w) > 1}
        plain = {w for w in found if w[0] != " " or len(w) == 1} - self.plain[0].keys()
        spaced = list(spaced.union(s for s in sections if s.isalpha()) - self.after_blank[0].keys())
        plain = list(plain)
        for after_blank, other, values in zip(self.after_blank, self.plain,
                                              self.look_up([" " + s for s in spaced] + plain)):
            after_blank.update(zip(spaced, values))
            other.update(zip(plain, values[len(spaced):]))
            after_blank.update([(section, joined(words, after_blank, other))
                                for section, words in several if len(words) > 1])

    def values(self, texts: list[str]) -> list[list[bytes]]:
        """For each kind of value, the texts' values."""
        if len(self.after_blank[0]) * len(self.after_blank) > MAX_ENTRIES:
            self.after_blank = [{} for _ in self.after_blank]
            self.plain = [{} for _ in self.plain]
        cut = [sections_of(text) for text in texts]
        firsts = [SPLIT.findall(sections.pop(0)) for sections in cut]
        self.learn(set().union(*cut) - self.after_blank[0].keys(), firsts)
        return [[joined(first, after_blank, other) + b"".join(map(after_blank.__getitem__, rest))
                 for first, rest in zip(firsts, cut)]
                for after_blank, other in zip(self.after_blank, self.plain)]


def joined(words: list[str], after_blank: dict[str, bytes], other: dict[str, bytes]) -> bytes:
    return b"".join([after_blank[w[1:]] if w[0] == " " and len(w) > 1 else other[w] for w in words])
