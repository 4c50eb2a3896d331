"""Detect PII in text: names, email and IP addresses, phone and account numbers, and secrets."""

from __future__ import annotations

import ipaddress
from collections import defaultdict
from collections.abc import Callable, Container, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from halfstar.llm.names import Mention, iter_name_searches


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _strip_non_alphanumeric(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _parse_card_number(written: str) -> str | None:
    return (
        None
        if luhn_remainder(_strip_non_alphanumeric(written))
        else _strip_non_alphanumeric(written)
    )


def _parse_iban(written: str) -> str | None:
    return (
        _strip_non_alphanumeric(written)
        if iban_remainder(_strip_non_alphanumeric(written)) == 1
        else None
    )


def _parse_phone_number(written: str) -> str | None:
    return (
        digits if 7 <= len(digits := _strip_non_alphanumeric(written)) <= 13 else None
    )


def _parse_password(written: str) -> str | None:
    return written if _strip_non_alphanumeric(written) else None


def _parse_ip_address(written: str) -> str | None:
    try:
        return ipaddress.ip_address(written).compressed
    except ValueError:
        return None


@dataclass(frozen=True)
class Detector:
    """A regex-based detector for one kind of PII.

    ``hint`` is a cheap regex used to prefilter texts. ``read`` normalizes a matched value, or returns None if invalid.
    """

    kind: str
    hint: str
    pattern: str
    read: Callable[[str], str | None] = str

    def find(self, text: str) -> Iterator[Mention]:
        """Yield a mention for each valid match in ``text``.

        An invalid match may include adjacent words, so it is retried without its trailing words and from a later start.
        """
        pattern, start = regex.compile(self.pattern), 0
        while match := pattern.search(text, start):
            start = match.start() + 1
            while match and not (value := self.read(match["value"])):
                match = pattern.match(
                    text, match.start(), max(text.rfind(" ", *match.span()), start)
                )
            if match:
                start = match.end()
                yield Mention(*match.span("value"), self.kind, value)


_SECRET_NAMES = (
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret|private)[_-]?key)"
)
_KEY_PREFIXES = r"gh[pousr]_|xox[abprs]-|[sp]k_(?:live|test)_|AIza|eyJ|Bearer "

# Overlapping matches are resolved by earliest start, then longest match, then detector order.
DETECTORS = (
    Detector(
        "secret",
        rf"""{_SECRET_NAMES}["']? *[=:]""",
        rf"""{_SECRET_NAMES}["']? {{0,3}}(?:= {{0,3}}["']?|: {{0,3}}(?:["']|(?=[^\s0-9]{{0,40}}[0-9])))"""
        r"""(?P<value>[^\s"',;]{5,}[A-Za-z0-9])""",
    ),
    Detector(
        "secret",
        rf"A[KS]IA|{_KEY_PREFIXES}",
        rf"\b(?:A[KS]IA(?P<value>[A-Z0-9]{{16}})\b|(?:{_KEY_PREFIXES})(?P<value>[A-Za-z0-9_.-]{{19,}}[A-Za-z0-9]))",
    ),
    Detector(
        "secret",
        "PRIVATE KEY-----",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s+(?:[\w-]+: .*\s+)*+(?P<value>[A-Za-z0-9+/=\s]{16,})",
    ),
    Detector(
        "secret",
        r"://[^\s/:@]*:",
        r"://[^\s/:@]{0,64}:(?P<value>[^\s/@]{1,256})@",
        _parse_password,
    ),
    Detector(
        "email",
        "@",
        r"\b(?P<value>\w[\w.%+-]{0,63}+@(?<!://[^\s/:@]{0,64}:[^\s/@]{1,256}@)(?:[\w-]{1,63}\.){1,8}\p{L}{2,24})\b",
        str.lower,
    ),
    Detector(
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        r"\b(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _parse_iban,
    ),
    Detector(
        "card",
        r"[0-9]{4}[ -]?[0-9]{4}",
        r"\b(?<![0-9]\.)(?P<value>[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5}))\b",
        _parse_card_number,
    ),
    Detector(
        "social_security",
        r"[0-9]-[0-9]{2}-[0-9]{4}",
        r"\b(?<!-)(?P<value>[0-8][0-9]{2}-[0-9]{2}-[0-9]{4})\b",
        _strip_non_alphanumeric,
    ),
    Detector(
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]",
        r"\b(?<![0-9]\.)(?P<value>(?:[0-9]{1,3}\.){3}[0-9]{1,3})\b(?!\.[0-9])",
        _parse_ip_address,
    ),
    Detector(
        "ipv6",
        r":[0-9A-Fa-f]*:",
        r"\b(?<!:)(?P<value>[23Ff][0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){1,7})\b(?!:[0-9A-Fa-f])",
        _parse_ip_address,
    ),
    # The value excludes the country code and the trunk prefix 0, so both forms of a number map to the same entity.
    Detector(
        "phone",
        r"\+[0-9]|[0-9]{3}[ .-][0-9]{4}",
        r"(?<![\w+])(?:\+[17][ .-]?\(?(?P<value>[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{2}[ -]?[0-9]{2})"
        r"|\+[2-689][0-9][ .-]?(?:\(0\) ?|\()?(?P<value>[0-9](?:[ .()-]{0,2}[0-9]){6,11})"
        r"|\(?(?P<value>[0-9]{3}(?:\) ?|[.-])[0-9]{3}[ .-][0-9]{4}|[2-9][0-9]{2} [2-9][0-9]{2}[ -][0-9]{4}))\b",
        _parse_phone_number,
    ),
    Detector(
        "phone",
        r"0[1-9][0-9]{0,3}\)?[ ./-][0-9]{2}",
        r"(?<![\w+]|[0-9][ .,/-])\(?0(?P<value>[1-9](?P<mark>[ .-])[0-9]{2}(?:(?P=mark)[0-9]{2}){3}"
        r"|[1-9][0-9]{1,3}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,4})\b(?![ .,/-][0-9])",
        _parse_phone_number,
    ),
)


def find_mentions(
    texts: pa.Array, common_words: Container[str] = ()
) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield the row index, text and sorted, non-overlapping mentions of each text that contains PII.

    ``common_words`` holds lowercase words whose capitalization does not indicate a name.
    """
    candidates_by_row = defaultdict(list)
    for detector in DETECTORS:
        hint_mask = (
            pc.match_substring_regex(texts, detector.hint)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        for row in np.flatnonzero(hint_mask).tolist():
            candidates_by_row[row] += detector.find(texts[row].as_py())
    for row, search in iter_name_searches(texts):
        candidates_by_row[row] += search.people(common_words)

    for row in sorted(candidates_by_row):
        mentions = []
        for mention in sorted(
            candidates_by_row[row], key=lambda mention: (mention.start, -mention.end)
        ):
            if not mentions or mentions[-1].end <= mention.start:
                mentions.append(mention)
        if mentions:
            yield row, texts[row].as_py(), mentions
