"""Candidate secret extraction and features for separating credentials from false positives."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Known credential formats and contexts. Each pattern captures the candidate in its only group.
_SECRET_PATTERNS = {
    "private_key": (
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----\s*(?:[\w-]+: .*\s+)*"
        r"((?:[A-Za-z0-9+/\\]{16,}\s+)*[A-Za-z0-9+/=\\]+)"
    ),
    "url_password": r"://[^\s:/@]{1,64}:([^\s/@]{3,256})@",
    "assignment": (
        r"(?i:password|passwd|passphrase|pwd|secret|token|key|credential|auth)[\w-]{0,24}"
        r"""["']?[ \t]{0,8}(?::=|=>|[=:])[ \t]{0,8}["']?([^\s"',;&]{7,})"""
    ),
    "authorization": r"\b(?:Bearer|Basic) ([\w.~+/=-]{12,})",
    "provider_key": (
        r"\b((?:AKIA|ASIA)[A-Z0-9]{16}\b|(?:gh[pousr]_|github_pat_|glpat-|xox[abeprs]-|AIza|"
        r"[sr]k_live_|sk-|npm_|hf_|pypi-)[\w-]{16,}|eyJ[\w-]{8,512}\.[\w-]{8,}\.[\w-]{8,})"
    ),
}
# Any other long token is a candidate if it mixes letters with digits, or lower with upper case.
_TOKEN_RE = re.compile(r"[\w+/-]{20,}={0,2}", re.ASCII)
_MIXED_CHARS_PATTERN = r"[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]"
_KINDS = [*_SECRET_PATTERNS, "random_token"]
_ANY_SECRET_RE = re.compile("|".join(_SECRET_PATTERNS.values()), re.ASCII)
_CONTEXT_CHARS = 60

# Words that are common in placeholders and source code but unlikely in random credentials.
DICTIONARY = """
    access account admin api app application auth base build cache change class client code config
    connection context controller create data database default demo dummy enter env environ error
    event example factory fake false field file form function get goes handler header here hidden
    http index input insert item key list load local login manager message model module name new
    none null object option pass password path placeholder private process provider public read
    redacted replace request required response sample secret self server service session set
    setting store string test text the this todo token true type undefined update user util value
    version view word your
""".split()
# Context keywords that indicate a credential, a benign identifier and an example, respectively.
_CONTEXT_KEYWORDS = [
    "access api auth authorization aws bearer credential key login passphrase passwd password "
    "private pwd secret token",
    "build cache checksum commit digest etag fingerprint foreign guid hash id image integrity md "
    "primary public request revision sha sort trace uuid version",
    "demo dummy example fake mock placeholder replace sample test your",
]
# Path keywords for production config, then for examples or generated files.
_PATH_KEYWORDS = [
    "conf config credentials deploy env ini pem prod production properties secrets settings yaml",
    "doc docs example examples fixture fixtures lock md mock readme sample spec test tests",
]
_DICTIONARY_WORD_RE = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Candidate(NamedTuple):
    """A possible secret with its zero-based character offset and surrounding same-line context."""

    start: int
    kind: str
    value: str
    before: str
    after: str


def prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Return (row index, text) for texts that may contain candidates, using a cheap regex check."""
    strings = texts.cast(pa.string())
    indices = np.flatnonzero(
        pc.match_substring_regex(
            strings, f"{_ANY_SECRET_RE.pattern}|{_MIXED_CHARS_PATTERN}"
        )
    )
    return zip(indices.tolist(), strings.take(indices).to_pylist())


def iter_candidates(text: str) -> Iterator[Candidate]:
    """Yield non-overlapping candidates in order, preferring named patterns to generic tokens."""
    spans, position = [], 0
    for match in [*_ANY_SECRET_RE.finditer(text), None]:
        tokens = _TOKEN_RE.finditer(
            text, position, match.start() if match else len(text)
        )
        spans += [
            (t.span(), _KINDS[-1])
            for t in tokens
            if re.search(_MIXED_CHARS_PATTERN, t[0])
        ]
        if match:
            spans.append((match.span(match.lastindex), _KINDS[match.lastindex - 1]))
            position = match.end()
    for (start, end), kind in spans:
        before = text[max(start - _CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
        after = text[end : end + _CONTEXT_CHARS].partition("\n")[0]
        yield Candidate(start, kind, text[start:end], before, after)


def features(kind: str, value: str, before: str, after: str, path: str) -> list[float]:
    """Compute length, entropy, character, dictionary coverage, path, context and kind features."""
    n = max(len(value), 1)
    char_classes = [c.islower() + 2 * c.isupper() + 3 * c.isdigit() for c in value]
    transitions = Counter(pairwise(char_classes))
    codepoint_deltas = Counter(ord(b) - ord(a) for a, b in pairwise(value))
    left, right, path_words = (
        [w.lower() for w in _WORD_RE.findall(s)] for s in (before, after, path)
    )
    return [
        len(value),
        -sum(count / n * math.log2(count / n) for count in Counter(value).values()),
        *(transitions[pair] / n for pair in product(range(4), repeat=2)),
        sum(count for (a, b), count in transitions.items() if a != b) / n,
        codepoint_deltas[0] / n,
        codepoint_deltas[1] / n,
        sum(c in "$<>(){}[]" for c in value) / n,
        sum(map(len, _DICTIONARY_WORD_RE.findall(value.lower()))) / n,
        *(
            any(word in path_words for word in keywords.split())
            for keywords in _PATH_KEYWORDS
        ),
        *(
            any(word in context for word in keywords.split())
            for keywords, context in product(
                _CONTEXT_KEYWORDS, [left[-1:], left[-3:], left + right]
            )
        ),
        *(kind == known_kind for known_kind in _KINDS),
    ]
