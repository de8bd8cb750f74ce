"""Find candidate credentials in text and extract features for a classifier."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

MIN_WORD_LETTERS, MAX_WORD_LETTERS = 4, 12

# Key and token prefixes used by popular services.
_VENDOR_PREFIX_RE = re.compile(
    r"(?:AKIA|ASIA)[A-Z0-9]{16}$|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ"
)

# Values that only reference a credential: variables, template placeholders and function calls.
_VARIABLE_RE = re.compile(
    r"\$\{\w+\}|\$[A-Z_]+|\{\{[\w.]+\}\}|<[\w-]+>|[a-z_.]+\(\w*\)?"
)

# Context keywords that suggest a credential or a benign identifier, respectively.
_SECRET_KEYWORD_RE = re.compile(
    r"passw|pwd|secret|token|key|auth|bearer|credential", re.I
)
_BENIGN_KEYWORD_RE = re.compile(
    r"commit|revision|checksum|digest|sha-?\d|md5|uuid|etag|integrity|example|(?<![a-z])id\b",
    re.I,
)

# Path substrings that suggest live configuration or sample/generated files, respectively.
_CONFIG_PATH_RE = re.compile(
    r"\.env|config|settings|credential|secret|deploy|prod", re.I
)
_SAMPLE_PATH_RE = re.compile(r"test|fixture|mock|example|sample|lock", re.I)

_PRIVATE_KEY_RE = re.compile(
    r"-----BEGIN[A-Z ]{0,20} PRIVATE KEY[A-Z ]{0,10}-----"
    r"(?:(?:[\w\s+/=:,\\]|-(?!--))*+-----END[A-Z ]{1,50}-----|(?:\s+[A-Za-z0-9+/=]{16,})*)"
)
_URL_PASSWORD_RE = re.compile(r"""://[^\s:/@]*+:([^\s/"']{3,})@""")
# Assignment operators are rare, so matching them first and looking back for the name is fast.
_ASSIGNMENT_RE = re.compile(r"""[:=]>?[ \t]*+(?=[^\s=])""")
# Names for user-chosen passwords and for non-secret lookup keys, respectively.
_PASSWORD_PATTERN = r"passw(?:or)?d|passphrase|passcode|pwd|(?<![a-z])pass|(?-i:Pass)"
_LOOKUP_KEY_PATTERN = (
    r"(?:cache|sort|primary|foreign|partition|lookup|group|row|index|object|label).?key"
)
_NAME_END_PATTERN = r"""["']?[ \t]*:?"""
_ASSIGNED_NAME_RE = re.compile(
    rf"(?:{_PASSWORD_PATTERN}|secret|token|key|credentials?){_NAME_END_PATTERN}$", re.I
)
_AFTER_PASSWORD, _AFTER_LOOKUP_KEY = (
    re.compile(rf"""(?:{name}){_NAME_END_PATTERN}[:=]>?[ \t]*["']?$""", re.I)
    for name in (rf"{_PASSWORD_PATTERN}|://[^\s:/@]*", _LOOKUP_KEY_PATTERN)
)
# A quoted value ends at its closing quote. An unquoted value includes a comma, semicolon or ampersand
# unless it is trailing or followed by another assignment, as in a query or connection string.
_ASSIGNED_VALUE_RE = re.compile(
    r""""((?:[^"\\\n]|\\.){6,}+)"|'((?:[^'\\\n]|\\.){6,}+)'"""
    r"""|((?:[^\s"',;&]|[,;&](?![\s"']|$|[A-Za-z_][\w.-]{0,32}(?: [A-Z]\w{0,16})?=)){6,}+)"""
)
_LONG_STRING_RE = re.compile(
    r"(?<![A-Za-z0-9+/_-])(?:eyJ[\w-]++\.[\w-]++\.[\w-]++|[A-Za-z0-9+/_-]{20,}+={0,2})",
    re.ASCII,
)
_CONTEXT_CHARACTERS = 32

FEATURE_NAMES = (
    "length",
    "entropy",
    "digit_share",
    "upper_share",
    "other_share",
    "vowel_share",
    "hex_share",
    "kind_changes",
    "digit_changes",
    "small_steps",
    "dictionary_coverage",
    "has_vendor_prefix",
    "is_variable",
    "is_key_block",
    "is_named",
    "is_named_password",
    "is_named_lookup_key",
    "has_spaces",
    "secret_words_inside",
    "secret_words_before",
    "harmless_words_before",
    "secret_words_after",
    "harmless_words_after",
    "in_settings_path",
    "in_sample_path",
)


class Candidate(NamedTuple):
    """A ``start:end`` character span and the kind of pattern that matched it."""

    start: int
    end: int
    kind: str


def find_candidates(text: str) -> list[Candidate]:
    """Find private keys, URL passwords, values assigned to names like "token", and long strings.

    Candidates are deduplicated by span and sorted by position, and may overlap.
    """
    kind_by_span = {}
    for start, end, kind in _matches(text):
        kind_by_span.setdefault((start, end), kind)
    return sorted(Candidate(*span, kind) for span, kind in kind_by_span.items())


def extract_features(
    text: str, candidate: Candidate, path: str, dictionary: frozenset[str]
) -> list[float]:
    """Return the candidate's feature vector in ``FEATURE_NAMES`` order."""
    start, end, kind = candidate
    value, length = text[start:end], end - start
    left_context = text[max(start - _CONTEXT_CHARACTERS, 0) : start].rpartition("\n")[2]
    right_context = text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0]
    char_counts = Counter(value)
    lowercased = value.lower()
    char_classes = value.translate(
        {ord(char): _char_class(char) for char in char_counts}
    )
    transitions = [pair for pair in pairwise(char_classes) if pair[0] != pair[1]]
    return [
        length,
        -sum(n / length * math.log2(n / length) for n in char_counts.values()),
        char_classes.count("9") / length,
        char_classes.count("A") / length,
        char_classes.count("-") / length,
        sum(map(lowercased.count, "aeiou")) / length,
        sum(map(lowercased.count, "0123456789abcdef")) / length,
        len(transitions) / length,
        sum("9" in pair for pair in transitions) / length,
        sum(0 <= second - first <= 1 for first, second in pairwise(map(ord, value)))
        / length,
        _count_dictionary_chars(lowercased, dictionary) / length,
        bool(_VENDOR_PREFIX_RE.match(value)),
        bool(_VARIABLE_RE.fullmatch(value)),
        kind == "private_key",
        kind in ("url_password", "assigned"),
        bool(_AFTER_PASSWORD.search(left_context)),
        bool(_AFTER_LOOKUP_KEY.search(left_context)),
        " " in value,
        len(_SECRET_KEYWORD_RE.findall(value)),
        len(_SECRET_KEYWORD_RE.findall(left_context)),
        len(_BENIGN_KEYWORD_RE.findall(left_context)),
        len(_SECRET_KEYWORD_RE.findall(right_context)),
        len(_BENIGN_KEYWORD_RE.findall(right_context)),
        bool(_CONFIG_PATH_RE.search(path)),
        bool(_SAMPLE_PATH_RE.search(path)),
    ]


def _matches(text: str) -> Iterator[Candidate]:
    for match in _PRIVATE_KEY_RE.finditer(text):
        yield Candidate(*match.span(), "private_key")
    for match in _URL_PASSWORD_RE.finditer(text):
        yield Candidate(*match.span(1), "url_password")
    pos = 0
    while assignment := _ASSIGNMENT_RE.search(text, pos):
        pos = assignment.end()
        name_match = _ASSIGNED_NAME_RE.search(
            text, assignment.start() - _CONTEXT_CHARACTERS, assignment.start()
        )
        if name_match and (value_match := _ASSIGNED_VALUE_RE.match(text, pos)):
            pos = value_match.end()
            yield Candidate(*value_match.span(value_match.lastindex), "assigned")
    for match in _LONG_STRING_RE.finditer(text):
        yield Candidate(*match.span(), "long_string")


def _char_class(char: str) -> str:
    if char.isalpha():
        return "A" if char.isupper() else "a"
    return "9" if char.isdigit() else "-"


def _count_dictionary_chars(value: str, dictionary: frozenset[str]) -> int:
    """Count the characters covered by at least one dictionary word."""
    n_covered = covered_end = 0
    for start in range(len(value)):
        max_end = min(start + MAX_WORD_LETTERS, len(value))
        for end in range(max_end, max(covered_end, start + MIN_WORD_LETTERS - 1), -1):
            if value[start:end] in dictionary:
                n_covered += end - max(covered_end, start)
                covered_end = end
                break
    return n_covered
