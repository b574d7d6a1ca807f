"""Secrets in texts: known forms, and other strings that a battery of tests finds random.

Keys and passwords of unknown form are long strings that look random for their
encoding (hexadecimal, base 32, letters of one case with or without digits, or base
64).  Two probabilities decide on each:

- how likely an ordinary word, name or number is to look so much like a random
  string.  It comes from the letters, their order and the changes between kinds of
  characters, and falls with every further character.
- how likely a random string is to look so uneven.  It comes from a chi-squared test
  that the alphabet is used evenly, a runs test on changes between kinds of
  characters, and a test of serial correlation.

The first divided by the second is the string's chance of being a false finding.  The
strings of one text are accepted by the Benjamini-Hochberg rule on these chances,
which holds the expected share of false findings.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from invoicelake.llm.words import bound_batches

KINDS = ("assign", "access", "hex", "random")
MASK = "[secret]"
# The share of wrong findings to expect among the random strings accepted in a text.
FALSE_DISCOVERY_RATE = 0.001

# Letters per thousand in European languages, from a to z.
LETTERS = dict(zip("abcdefghijklmnopqrstuvwxyz", (
    85, 15, 32, 40, 140, 15, 18, 30, 75, 4, 10, 48, 27, 75, 62, 24, 5, 68, 68, 68, 40, 12, 12, 3, 8, 6)))
VOWELS = "aeiouy"
# How often a vowel follows a vowel, one consonant, and several consonants.
VOWEL_AFTER = (0.2, 0.55, 0.75)
# How often a lower-case letter, capital, digit and other sign follow each of these kinds in names.
FOLLOWS = (
    (0.90, 0.04, 0.02, 0.04),
    (0.45, 0.49, 0.02, 0.04),
    (0.04, 0.04, 0.84, 0.08),
    (0.50, 0.20, 0.20, 0.10),
)

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}+")

_ALPHABETS = (
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 16),
    (re.compile(r"[a-z]+|[A-Z]+"), 26),
    (re.compile(r"[A-Z2-7]+|[a-z2-7]+"), 32),
    (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 36),
    (re.compile(r"[A-Za-z0-9+/_-]+"), 64),
)


def _letter_costs() -> list[dict[str, float]]:
    """The log probability of each letter after a vowel, one consonant, and several consonants."""
    vowels = sum(LETTERS[c] for c in VOWELS)
    consonants = sum(LETTERS.values()) - vowels
    return [
        {c: math.log(n / vowels * share if c in VOWELS else n / consonants * (1 - share)) for c, n in LETTERS.items()}
        for share in VOWEL_AFTER
    ]


_LETTER = _letter_costs()
_FOLLOW = [[math.log(p) for p in row] for row in FOLLOWS]
_DIGIT, _SIGN = math.log(1 / 10), math.log(1 / 4)


def _kind(character: str) -> int:
    return 0 if character.islower() else 1 if character.isupper() else 2 if character.isdigit() else 3


def _alphabet(string: str) -> int:
    """The size of the smallest encoding that has all characters of the string."""
    return next(size for form, size in _ALPHABETS if form.fullmatch(string))


def ordinary_chance(string: str) -> float:
    """A bound on the probability that an ordinary string looks as random as this one.

    An ordinary string is ``t`` times likelier as a random one with a probability of
    at most ``1 / t`` (Markov's inequality), whatever its length.
    """
    ordinary, before, consonants = 0.0, 3, 1
    # Words in capitals are as ordinary as others.
    for character in string.lower() if string.isupper() else string:
        kind = _kind(character)
        ordinary += _FOLLOW[before][kind]
        if kind < 2:
            letter = character.lower()
            ordinary += _LETTER[consonants][letter]
            consonants = 0 if letter in VOWELS else min(consonants + 1, 2)
        else:
            ordinary += _DIGIT if kind == 2 else _SIGN
            consonants = 1
        before = kind
    return math.exp(min(0.0, ordinary + len(string) * math.log(_alphabet(string))))


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def random_chance(string: str) -> float:
    """The probability that a random string of the same encoding does as badly in the worst of three tests."""
    size, alphabet = len(string), _alphabet(string)
    squares = alphabet / size * sum(string.count(c) ** 2 for c in set(string)) - size
    # Wilson and Hilferty's normal form of the chi-squared distribution.
    freedom = alphabet - 1
    z = ((max(squares, 0.0) / freedom) ** (1 / 3) - 1 + 2 / (9 * freedom)) / math.sqrt(2 / (9 * freedom))
    tests = [math.erfc(z / math.sqrt(2)) / 2]
    kinds = [_kind(c) for c in string]
    same = sum((kinds.count(i) / size) ** 2 for i in range(4))
    if same < 1:
        changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
        tests.append(_two_sided((changes - (size - 1) * (1 - same)) / math.sqrt((size - 1) * same * (1 - same))))
    values = [ord(c) for c in string]
    mean = sum(values) / size
    variance = sum((v - mean) ** 2 for v in values)
    if variance:
        serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / variance
        tests.append(_two_sided((serial + 1 / size) * math.sqrt(size)))
    return min(1.0, len(tests) * min(tests))


def false_chance(string: str) -> float:
    """The chance that a string taken for random is an ordinary one."""
    ordinary = ordinary_chance(string)
    return ordinary if ordinary == 1 else min(1.0, ordinary / max(random_chance(string), 1e-300))


def random_strings(text: str) -> list[tuple[int, int]]:
    """The places of random strings in the text, at the false discovery rate."""
    found = sorted((false_chance(m.group()), m.span()) for m in _CANDIDATE.finditer(text))
    accepted = max((i for i, (chance, _) in enumerate(found, 1) if chance <= FALSE_DISCOVERY_RATE * i / len(found)), default=0)
    return [span for _, span in found[:accepted]]


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of every finding, in order; kinds are numbered as in ``KINDS``."""
    known = [
        *((m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m.group(2)) >= 8),
        *((m.start(), 1, m.end()) for m in _ACCESS.finditer(text)),
        *((m.start(), 2, m.end()) for m in _HEX.finditer(text)),
    ]
    return sorted(known + [(start, 3, end) for start, end in random_strings(text)])


def mask_secrets(text: str) -> str:
    """The text with every finding, or run of overlapping ones, replaced by ``MASK``."""
    parts, at = [], 0
    for start, _, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@F.arrow_udf(
    ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))
)
def _find(texts: pa.Array) -> pa.Array:
    return pa.array(
        [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t or "")] for t in texts.to_pylist()], _SPANS
    )


@F.arrow_udf(StringType())
def _mask(texts: pa.Array) -> pa.Array:
    return pa.array([t if t is None else mask_secrets(t) for t in texts.to_pylist()], pa.string())


def secret_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, findings`` for every row: kind, start and end (code points, end exclusive) by start.

    Null and empty texts have no findings; repeated rows have the same ones.
    """
    bound_batches(documents.sparkSession)
    return documents.select("doc_id", _find("text").alias("findings"))


def mask_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with secrets masked in ``text`` and ``n_chars``, if there, counted anew.

    Null texts stay null, empty ones empty.  Repeated rows are masked alike.
    """
    bound_batches(documents.sparkSession)
    masked = documents.withColumn("text", _mask("text"))
    if "n_chars" not in documents.columns:
        return masked
    return masked.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars")))


def secret_summary(documents: DataFrame) -> DataFrame:
    """Per document the number of findings of each known form, a digest of their places, and all places as text."""
    def places(findings) -> F.Column:
        return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")

    return secret_spans(documents).select(
        "doc_id",
        number("assign").alias("n_assign"),
        number("access").alias("n_access"),
        number("hex").alias("n_hex"),
        F.sha2(places(F.filter("findings", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        places(F.col("findings")).alias("spans"),
    )
