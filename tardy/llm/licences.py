"""Licence notices and licence expressions in texts.

An Aho-Corasick automaton finds identifier tags and notice phrases in one pass over the words of a
text; a shunting-yard parser evaluates the and/or/with expression behind an identifier tag.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tardy.llm.batches import documents, id_and_text, map_batches, texts_of

# Notice phrases that are always reported, as lower-case words, and their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Further notice phrases and their labels.
MORE_PHRASES = {
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "public domain": "public-domain",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
}
TAG_WORDS = "spdx license identifier"
TAG = re.compile(r"SPDX-License-Identifier[ \t]*:", re.IGNORECASE)
EXPRESSION_TOKEN = re.compile(
    r"[()]|(?:DocumentRef-[A-Za-z0-9.-]+:)?[A-Za-z0-9][A-Za-z0-9.+-]*", re.IGNORECASE)
# Families of licence identifiers; a name is one of them, with or without a version and a variant.
FAMILIES = (
    "0BSD AFL AGPL Apache APSL Artistic Beerware BlueOak BSD BSL CC CC0 CDDL CECILL CPL ECL EFL EPL "
    "EUPL FTL GFDL GPL HPND ICU IJG ISC JSON LGPL libpng LPPL MIT MPL MS-PL MS-RL MulanPSL NCSA "
    "ODbL ODC-By OFL OpenSSL OSL PDDL PHP PostgreSQL PSF Python QPL Ruby SSPL TCL Unlicense UPL "
    "Vim W3C WTFPL X11 Zlib ZPL").split()
LICENCE_NAME = re.compile(
    rf"(?:{'|'.join(map(re.escape, FAMILIES))})(?:-[a-z0-9.]+)*\+?|"
    r"(?:DocumentRef-[a-z0-9.-]+:)?LicenseRef-[a-z0-9.-]+", re.IGNORECASE)
EXCEPTION_NAME = re.compile(r"[a-z0-9.-]*exception[a-z0-9.-]*", re.IGNORECASE)
# What may stand before a part of an expression: blanks, quotation marks and emphasis.
EXPRESSION_GAP = re.compile(r"[ \t\"'`*]*")
# How far a licence restricts reuse, from 0 (free) to 1 (no reuse), by the start of its name.
RESTRICTIONS = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0,
    "mit": 0.1, "bsd": 0.1, "isc": 0.1, "apache": 0.1,
    "cc-by-nc": 0.8, "cc-by-nd": 0.8, "cc-by-sa": 0.5, "cc-by": 0.2,
    "mpl": 0.4, "lgpl": 0.4, "agpl": 0.7, "gpl": 0.6,
    "reserved": 1.0,
}
UNKNOWN_RESTRICTION = 0.9
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
# Bytes outside words (ASCII other than letters and digits) become blanks, A-Z become a-z.
WORD_BYTES = bytes(
    c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()

COLUMNS = {"doc_id": "bigint", "n_words": "bigint", "n_base": "bigint", "first_word": "bigint",
           "last_word": "bigint", "base_labels": "string", "labels": "string",
           "expression": "string", "score": "double"}


def restriction(name: str) -> float:
    """The figure of the longest listed name that ``name`` starts with."""
    known = [k for k in RESTRICTIONS if name == k or name.startswith((k + "-", k + "+"))]
    return RESTRICTIONS[max(known, key=len)] if known else UNKNOWN_RESTRICTION


def leading_expression(text: str, at: int = 0) -> str:
    """The longest well-formed expression that starts at ``at``, or an empty text.

    It ends where no operator follows a complete operand, at names that are neither a licence nor,
    after ``with``, an exception, at other characters than those of EXPRESSION_GAP, and at a full
    stop, which is left out.
    """
    tokens: list[str] = []
    complete = depth = 0
    operand_next = True
    while token := EXPRESSION_TOKEN.match(text, EXPRESSION_GAP.match(text, at).end()):
        at = token.end()
        name = token.group().rstrip(".-")
        if name == "(":
            if not operand_next:
                break
            depth += 1
        elif name == ")":
            if operand_next or not depth:
                break
            depth -= 1
        elif (name.lower() in PRECEDENCE) == operand_next:
            break
        elif operand_next and not (
                EXCEPTION_NAME if tokens and tokens[-1].lower() == "with" else LICENCE_NAME).fullmatch(name):
            break
        else:
            operand_next = not operand_next
        tokens.append(name)
        if not (operand_next or depth):
            complete = len(tokens)
        if name != token.group():
            break
    return " ".join(tokens[:complete])


def evaluate(expression: str) -> tuple[list[str], float] | None:
    """Licences named in an expression and the restriction it comes to; None if it is malformed.

    ``and`` binds both sides, so the stricter counts; ``or`` leaves the choice, so the milder
    counts; ``with`` names an exception, which halves the restriction of the licence before it.
    """
    names: list[str] = []
    values: list[float] = []
    operators: list[str] = []

    def reduce_top() -> bool:
        operator = operators.pop()
        if operator not in PRECEDENCE or len(values) < 2:
            return False
        right, left = values.pop(), values.pop()
        values.append({"or": min(left, right), "and": max(left, right), "with": left / 2}[operator])
        return True

    operand_next = True
    for token in EXPRESSION_TOKEN.findall(expression.lower()):
        if token == "(" and operand_next:
            operators.append(token)
        elif token in PRECEDENCE and not operand_next:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[token]:
                if not reduce_top():
                    return None
            operators.append(token)
            operand_next = True
        elif token == ")" and not operand_next:
            while operators and operators[-1] != "(":
                if not reduce_top():
                    return None
            if not operators:
                return None
            operators.pop()
        elif token not in "()" and token not in PRECEDENCE and operand_next:
            if not (operators and operators[-1] == "with"):
                names.append(token)
            values.append(restriction(token))
            operand_next = False
        else:
            return None
    while operators:
        if not reduce_top():
            return None
    return (names, values[0]) if len(values) == 1 and not operand_next else None


def build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in {**BASE_PHRASES, **MORE_PHRASES, TAG_WORDS: ""}.items():
        automaton.add_word(f" {phrase} ", (len(phrase) + 2, label, phrase in BASE_PHRASES))
    automaton.make_automaton()
    return automaton


def scan_text(text: str, automaton: ahocorasick.Automaton) -> tuple:
    """The values of COLUMNS after ``doc_id`` for one text."""
    words = text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    base, labels, places, tagged, at, index = set(), set(), [], False, 0, 0
    for end, (size, label, in_base) in sorted(automaton.iter(line), key=lambda m: m[0] - m[1][0]):
        if in_base:
            start = end - size + 1
            index += line.count(" ", at, start)
            at = start
            places.append(index)
            base.add(label)
        elif label:
            labels.add(label)
        else:
            tagged = True
    levels = [restriction(label) for label in base | labels]
    expression = None
    for tag in TAG.finditer(text) if tagged else ():
        found = leading_expression(text, tag.end())
        if (result := evaluate(found)) is not None:
            expression = expression or found
            labels.update(result[0])
            levels.append(result[1])
    return (len(words), len(places), places[0] if places else None, places[-1] if places else None,
            ",".join(sorted(base)), ",".join(sorted(base | labels)), expression,
            max(levels, default=0.0))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: notice places, labels, expression and restriction score.

    ``first_word`` and ``last_word`` are the smallest and largest start of a base phrase, in words
    from 0, or null. ``expression`` is the first well-formed expression right behind an identifier
    tag, else null; other text may follow it. ``score`` is the strictest restriction found, 0
    where nothing is found. Null and empty texts have no words and empty label lists; repeated
    rows give repeated results; other columns are not read.
    """
    def make():
        automaton = build_automaton()

        def step(batch: pa.RecordBatch) -> dict:
            found = [scan_text(text, automaton) for text in texts_of(batch)]
            return {"doc_id": batch.column("doc_id"), **dict(zip(list(COLUMNS)[1:], zip(*found)))}
        return step

    return map_batches(id_and_text(docs, id_col, text_col), COLUMNS, make)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence scan of every document."""
    return scan_licences(documents(spark, data_dir))
