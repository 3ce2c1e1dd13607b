"""Personal data in texts by weak supervision.

Strict patterns always count. Further candidates are judged: numbers that look like local phone
numbers, card and phone numbers that run into a neighbouring number, keys and passwords, account and
identity numbers, and the names and addresses that gazetteers and titles propose. A pattern, a
gazetteer, a context and a shape labeler vote on every candidate of the corpus,
expectation-maximisation estimates how reliable each labeler is from how they agree, and a logistic
span classifier, trained on the resulting probabilities, decides.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.batches import (batch_of, ddl, documents, id_and_text, map_batches, slices_of,
                               texts_of, unpacked)

KINDS = ("email", "ip", "card", "phone", "secret", "account", "identity", "name", "address")
BASE_KINDS = KINDS[:4]
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++)+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CARD_DIGITS = (12, 19)
PHONE_DIGITS = (9, 15)
# Cards are written in groups of at least so many digits; shorter ones are dates or months.
CARD_GROUP = 3
DIGITS = re.compile(r"[0-9]+")
LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
SECRET = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}")
# A value given to a password or key by name.
ASSIGNED = re.compile(r"[:=][ \t]*[\"']?([^\s\"',;<>]{6,})")
SECRET_NAME = re.compile(r"(?:passw(?:or)?d|passwort|contraseña|mot de passe|pwd|secret|token|api[ _-]?key)"
                         r"[\"']?[ \t]*\Z", re.IGNORECASE)
ASSIGNMENT_END = re.compile(r"[:=][ \t]*[\"']?\Z")
ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
# Two words with capitals; the first must be a title or a given name.
NAME = re.compile(r"\b(?=([A-Z][a-zà-ÿ]+)\.? ([A-Z][a-zà-ÿ]+(?:[ -][A-Z][a-zà-ÿ]+)?))")
ADDRESS = re.compile(
    r"\b[0-9]{1,5}[a-z]?,? (?:[A-Z][a-z]+ ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard"
    r"|Blvd|Court|Ct|Square|Way)\b|\b[A-ZÄÖÜ][a-zäöüß]+(?:straße|strasse|str\.|weg|platz|gasse|allee) [0-9]+"
    r"|\b[0-9]{1,4},? (?:rue|avenue|boulevard|place|chemin) (?:de |du |des |la |l')*[A-ZÀ-Ü][a-zà-ÿ]+"
    r"|\b(?:Calle|Avenida|Plaza|Paseo) (?:de |del |la |los )*[A-ZÀ-Ü][a-zà-ÿ]+,? [0-9]+")

# Gazetteers: common top-level domains, first digits of card issuers, prefixes of access keys.
DOMAIN_ENDS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu"}
CARD_STARTS = ("34", "36", "37", "38", "4", "51", "52", "53", "54", "55", "6011", "65")
KEY_STARTS = ("sk", "pk", "ghp", "gho", "AKIA", "xox", "eyJ")
ACCOUNT_COUNTRIES = set("AT BE BG CH CY CZ DE DK EE ES FI FR GB GR HR HU IE IT LT LU LV MT NL NO PL PT RO "
                        "SE SI SK TR".split())
TITLES = set("Mr Mrs Ms Miss Dr Prof Sir Madame Monsieur Herr Frau Señor Señora".split())
GIVEN_NAMES = set((
    "James Mary John Patricia Robert Jennifer Michael Linda William Elizabeth David Barbara Richard Susan "
    "Joseph Jessica Thomas Sarah Charles Karen Christopher Nancy Daniel Lisa Matthew Margaret Anthony "
    "Betty Mark Sandra Steven Ashley Paul Kimberly Andrew Emily Joshua Donna Kenneth Michelle Kevin Carol "
    "Brian Amanda George Melissa Edward Deborah Jean Marie Pierre Nathalie Philippe Isabelle Nicolas "
    "Catherine Laurent Sylvie Peter Ursula Wolfgang Monika Hans Petra Klaus Sabine Stefan Renate Andreas "
    "Helga Antonio Carmen José María Manuel Francisco Dolores Juan Pilar Javier Teresa Carlos Ana Luis "
    "Laura Anna Maria Sofia Elena Ivan Olga Ahmed Fatima Mohammed Aisha Wei Yuki Raj Priya").split())
PLACES = re.compile(r"London|Paris|Berlin|Madrid|New York|Chicago|Boston|Houston|Hamburg|München|Lyon|Sevilla"
                    r"|Vienna|Wien|Zürich|Dublin|Toronto|Sydney|\b[A-Z]{2} [0-9]{5}\b|\b[0-9]{5} [A-ZÀ-Ü]")
PRIVATE_NETWORKS = ("10.", "127.", "192.168.", "0.", "255.")
# Words shortly before a span that speak for and against personal data.
CUES = re.compile(r"mail|contact|call|phone|tel|fax|mobile|host|address|card|visa|pay|token|key"
                  r"|secret|passw|api|\bname|signed|regards|sincerely|lives at|resid|ssn|social sec|iban"
                  r"|account", re.IGNORECASE)
COUNTER_CUES = re.compile(r"version|isbn|issn|doi|order|page|commit|sha|hash|id\b", re.IGNORECASE)
CONTEXT_CHARS = 30
PATTERN_COLUMNS = {"pattern": "string", "n": "bigint"}
COLUMNS = {"doc_id": "bigint", **{f"n_{kind}": "bigint" for kind in BASE_KINDS},
           "base_spans": "string", "spans": "string"}

Span = tuple[int, int, int]  # start, kind, end: sorts by start, then kind


def luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses from the left: each ``@`` takes all local-part characters before it."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if local else None
        free = at + 1
        if domain:
            spans.append((at - local, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    return spans


def addresses(text: str) -> list[tuple[int, int]]:
    """Dotted chains of numbers in groups of four, each number at most 255."""
    spans = []
    for chain in DOTTED.finditer(text):
        parts = chain.group().split(".")
        start = chain.start()
        for i in range(0, len(parts) - 3, 4):
            group = parts[i:i + 4]
            end = start + sum(map(len, group)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in group):
                spans.append((start, end))
            start = end + 1
    return spans


def base_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, in order of start and kind."""
    spans = [(start, 0, end) for start, end in emails(text)]
    if DIGIT.search(text):
        spans += [(start, 1, end) for start, end in addresses(text)]
        for kind, pattern, (least, most) in ((2, CARD, CARD_DIGITS), (3, PHONE, PHONE_DIGITS)):
            for found in pattern.finditer(text):
                digits = "".join(DIGIT.findall(found.group()))
                if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                    spans.append((found.start(), kind, found.end()))
    return sorted(spans)


def cards_within(text: str, start: int, end: int) -> list[Span]:
    """Card numbers among the digit groups of a longer chain of numbers; none overlap.

    Runs of groups with a card's length and check digit count; those that start like an issuer's
    cards come first, then longer ones.
    """
    groups = [m.span() for m in DIGITS.finditer(text, start, end)]
    found = []
    for first in range(len(groups)):
        digits = ""
        for last in range(first, len(groups)):
            group = text[slice(*groups[last])]
            if len(group) < CARD_GROUP or len(digits) + len(group) > CARD_DIGITS[1]:
                break
            digits += group
            if len(digits) >= CARD_DIGITS[0] and luhn(digits):
                found.append((not digits.startswith(CARD_STARTS), -len(digits), first, last))
    spans, taken = [], set()
    for _, _, first, last in sorted(found):
        if taken.isdisjoint(range(first, last + 1)):
            taken.update(range(first, last + 1))
            spans.append((groups[first][0], 2, groups[last][1]))
    return spans


def phone_within(text: str, start: int, end: int) -> list[Span]:
    """The phone number at the start of a longer chain of numbers.

    Of the ends that give a phone number's length, the one before the widest gap counts, then one
    before a blank, then the last.
    """
    groups, n, ends = DIGITS.finditer(text, start, end), 0, []
    before = next(groups)
    for group in groups:
        n += len(before.group())
        if n > PHONE_DIGITS[1]:
            break
        if n >= PHONE_DIGITS[0]:
            gap = text[before.end():group.start()]
            ends.append((len(gap), " " in gap, before.end()))
        before = group
    return [(start, 3, max(ends)[2])] if ends else []


def numbers_within(text: str) -> list[Span]:
    """Card and phone numbers inside matches that are no card or phone number as a whole."""
    spans = []
    for pattern, (least, most), within in ((CARD, CARD_DIGITS, cards_within),
                                           (PHONE, PHONE_DIGITS, phone_within)):
        for found in pattern.finditer(text):
            if found.end() - found.start() > least:
                digits = "".join(DIGITS.findall(found.group()))
                if len(digits) > most or pattern is CARD and len(digits) > least and not luhn(digits):
                    spans += within(text, *found.span())
    return spans


def valid_account(text: str) -> bool:
    """Whether an international account number's check digits fit."""
    number = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def further_candidates(text: str, base: list[Span]) -> list[Span]:
    """Candidates that strict patterns miss and that overlap none of their spans."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(1), 4, m.end(1)) for m in ASSIGNED.finditer(text)
                  if SECRET_NAME.search(text, max(0, m.start() - CONTEXT_CHARS), m.start())]
    found += [(m.start(2) if m[1] in TITLES else m.start(), 7, m.end(2)) for m in NAME.finditer(text)
              if m[1] in TITLES or m[1] in GIVEN_NAMES]
    if DIGIT.search(text):
        found += numbers_within(text)
        found += [(m.start(), 3, m.end()) for m in LOCAL_PHONE.finditer(text)]
        found += [(m.start(), 4, m.end()) for m in SECRET.finditer(text)
                  if DIGIT.search(m.group()) and re.search("[A-Za-z]", m.group())]
        found += [(m.start(), 5, m.end()) for m in ACCOUNT.finditer(text) if valid_account(m.group())]
        found += [(m.start(), 6, m.end()) for m in IDENTITY.finditer(text)]
        found += [(m.start(), 8, m.end()) for m in ADDRESS.finditer(text)]
    free, taken, i = [], 0, 0
    for start, kind, end in sorted(found):
        while i < len(base) and base[i][0] < end:
            taken = max(taken, base[i][2])
            i += 1
        if start >= taken:
            free.append((start, kind, end))
            taken = end
    return free


def votes(text: str, span: Span, strict: bool) -> str:
    """The span's pattern: kind, votes of the four labelers (1, 0 or - for none), length class."""
    start, kind, end = span
    value = text[start:end]
    digits = "".join(DIGIT.findall(value))
    gazetteer = {0: value.rpartition(".")[2].lower() in DOMAIN_ENDS or None,
                 1: False if value.startswith(PRIVATE_NETWORKS) else None,
                 2: digits.startswith(CARD_STARTS),
                 3: False if digits.startswith("000") else None,
                 4: value.startswith(KEY_STARTS) or None,
                 5: value[:2] in ACCOUNT_COUNTRIES,
                 6: not value.startswith(("000", "666", "9")) and "-00-" not in value,
                 7: value.split(" ")[0] in GIVEN_NAMES or None,
                 8: bool(PLACES.search(text, end, end + CONTEXT_CHARS)) or None}[kind]
    before = text[max(0, start - CONTEXT_CHARS):start]
    titled = kind == 7 and before.rstrip(". ").rpartition(" ")[2] in TITLES
    context = True if titled or CUES.search(before) else False if COUNTER_CUES.search(before) else None
    assigned = kind == 4 and bool(context) and ASSIGNMENT_END.search(before) is not None
    shape = len(set(value)) >= 6 if kind != 1 else None
    # Cards and phone numbers cut out of longer chains have passed the strict patterns' checks.
    pattern = (strict or kind in (2, 5, 6, 8) or titled or assigned or (kind == 3 and value.startswith("+"))
               or (kind == 4 and bool(re.fullmatch("[0-9a-f]{32,}", value))))
    if kind == 7 and not pattern:
        pattern = None  # no title is no sign against a name
    given = (pattern, gazetteer, context, shape)
    marks = "".join("-" if v is None else str(int(v)) for v in given)
    return f"{kind}{marks}{min(3, len(value) // 12)}"


def estimate(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    Labelers vote independently given the truth; their hit and false-alarm rates and the share of
    personal data per kind start from the majority vote and are smoothed by one vote each way.
    """
    names = sorted(patterns)
    n = np.array([patterns[p] for p in names], float)
    kind = np.array([int(p[0]) for p in names])
    given = np.array([[{"1": 1.0, "0": 0.0, "-": np.nan}[v] for v in p[1:5]] for p in names])
    cast = ~np.isnan(given)
    given = np.where(cast, given, 0)
    truth = (given.sum(1) + 1) / (cast.sum(1) + 2)
    for _ in range(rounds):
        log_odds = np.zeros(len(names))
        for side, weight in ((1, n * truth), (-1, n * (1 - truth))):
            yes = (weight[:, None] * given * cast).sum(0)
            rate = (yes + (2 if side > 0 else 1)) / ((weight[:, None] * cast).sum(0) + 3)
            log_odds += side * (cast * np.log(np.where(given > 0, rate, 1 - rate))).sum(1)
            share = np.bincount(kind, weight, len(KINDS)) + 1
            log_odds += side * np.log(share[kind])
        truth = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return dict(zip(names, truth))


@dataclass
class SpanClassifier:
    """Logistic regression on kind, votes and length class of a span."""

    weights: dict[str, float]

    @staticmethod
    def features(pattern: str) -> list[str]:
        return [f"{i}{mark}" for i, mark in enumerate(pattern)] + [f"kind{pattern[0]}{pattern[1:5]}"]

    @classmethod
    def train(cls, patterns: dict[str, int], rounds: int = 300) -> SpanClassifier:
        """Fit the estimated probabilities, weighting patterns by the logarithm of their count.

        Without patterns no candidate is accepted.
        """
        if not patterns:
            return cls({})
        truth = estimate(patterns)
        names = sorted({f for p in patterns for f in cls.features(p)})
        at = {f: i for i, f in enumerate(names)}
        x = np.zeros((len(patterns), len(names)))
        for row, pattern in enumerate(patterns):
            x[row, [at[f] for f in cls.features(pattern)]] = 1
        y = np.array([truth[p] for p in patterns])
        n = np.log1p(np.array(list(patterns.values()), float))
        w = np.zeros(len(names))
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-x @ w))
            w += ((n * (y - p)) @ x - 0.01 * w) / (x.T @ n)
        return cls(dict(zip(names, w)))

    def accepts(self, pattern: str) -> bool:
        return sum(self.weights.get(f, 0.0) for f in self.features(pattern)) > 0


def train_classifier(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Learn from the votes on every candidate of all texts.

    Only the counts of distinct vote patterns, at most 9 * 3**4 * 4, reach the driver.
    """
    def run(batches):
        for batch in (part for whole in batches for part in slices_of(whole, 0)):
            counts = Counter()
            for text in texts_of(batch):
                base = base_spans(text)
                counts.update(votes(text, span, True) for span in base)
                counts.update(votes(text, s, False) for s in further_candidates(text, base))
            yield batch_of(PATTERN_COLUMNS, {"pattern": list(counts), "n": list(counts.values())})

    texts = docs.select(docs[text_col].cast("string").alias("text"))
    counts = texts.mapInArrow(run, ddl(PATTERN_COLUMNS)).groupBy("pattern").agg(F.sum("n"))
    return SpanClassifier.train({pattern: n for pattern, n in counts.collect()})


def spans_of(text: str, classifier: SpanClassifier) -> tuple[list[Span], list[Span]]:
    """Strict spans, and all spans."""
    base = base_spans(text)
    more = [s for s in further_candidates(text, base)
            if classifier.accepts(votes(text, s, False))]
    return base, sorted(base + more) if more else base


def written(spans: list[Span]) -> str:
    return ",".join([f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans])


def find_personal_data(docs: DataFrame, classifier: SpanClassifier, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per input row: counts of strict spans by kind, strict spans and all spans.

    Spans are written ``kind:start:end`` in code points, end exclusive, by start, then kind. Null
    and empty texts have none; repeated rows give repeated results; other columns are not read.
    """
    def make():
        def step(batch: pa.RecordBatch) -> dict:
            found = [spans_of(text, classifier) for text in texts_of(batch)]
            return {"doc_id": batch.column("doc_id"),
                    **{f"n_{name}": [sum(s[1] == kind for s in base) for base, _ in found]
                       for kind, name in enumerate(BASE_KINDS)},
                    "base_spans": [written(base) for base, _ in found],
                    "spans": [written(every) for _, every in found]}
        return step

    return map_batches(id_and_text(docs, id_col, text_col), COLUMNS, make)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; null texts stay null."""
    classifier = train_classifier(docs)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    text_at = docs.columns.index("text")

    def run(batches):
        for batch in (part for whole in batches for part in slices_of(whole, text_at, "row")):
            texts = [text and masked(text, spans_of(text, classifier)[1])
                     for text in batch.column("row").field(text_at).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())],
                                             names=["row", "masked"])

    out = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, masked string")
    return unpacked(out, docs.columns, "text", "masked")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document; strict spans as counts and a SHA-256 of their list."""
    docs = documents(spark, data_dir, "doc_id", "text")
    found = find_personal_data(docs, train_classifier(docs))
    return found.select("doc_id", *[f"n_{kind}" for kind in BASE_KINDS],
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"),
                        "spans")
