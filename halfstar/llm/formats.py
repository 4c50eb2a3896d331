"""Generate format-preserving surrogates from a keyed permutation of all values with the same format."""

from __future__ import annotations

import hmac
import ipaddress
import math
import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import count
from typing import NamedTuple

import regex

from halfstar.llm.entities import iban_remainder, luhn_remainder
from halfstar.llm.names import CHINESE_SURNAMES, GIVEN_NAMES, NAME_GROUPS


class PhonemeInventory(NamedTuple):
    """Settings for synthetic names: two alternating character sets, given-name endings and a minimum length."""

    consonants: str
    vowels: str
    female_endings: Sequence[str]
    male_endings: Sequence[str]
    shortest: int = 4


PHONEMES_BY_SCRIPT = {
    "Latin": PhonemeInventory("bdfghklmnprstvz", "aeiou", ["a"], ["o"]),
    "Cyrillic": PhonemeInventory("бвгдзклмнпрст", "аеиоу", ["а"], ["ий"]),
    "Greek": PhonemeInventory("βγδθκλμνπρτφχ", "αειο", ["α"], ["ος"]),
    "Arabic": PhonemeInventory("بتجحدرزسشصطعفقكلمنه", "اوي", ["ة"], ["د", "ر", "م"]),
    "Han": PhonemeInventory(
        "文华平安晓嘉思雨子清新宁",
        "明云天佳瑞泽书远青林海星",
        "芳娜敏静丽艳娟霞燕玲婷雪",
        "伟强磊军勇杰涛超刚峰鹏辉",
        1,
    ),
}

# Initials and Chinese surnames are permuted within these closed sets.
LETTER_SETS = (
    string.ascii_lowercase,
    "абвгдежзиклмнопрстуфхцчшэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
    *CHINESE_SURNAMES,
)

# Valid IPv4 octets, grouped by number of digits.
OCTETS = {
    width: [str(octet) for octet in range(256) if len(str(octet)) == width]
    for width in (1, 2, 3)
}

# Vary at most this many positions between attempts. That already gives more values than any corpus has entities.
MAX_VARYING_POSITIONS = 32

# A synthetic name grows by a syllable after this many attempts, so candidates never run out.
ATTEMPTS_PER_NAME_LENGTH = 8


class KeyedRandom:
    """A keyed pseudorandom number generator using HMAC-SHA-256 in counter mode."""

    def __init__(self, key: bytes, *seed: object):
        derived_key = hmac.digest(key, repr(seed).encode(), "sha256")
        blocks = (
            hmac.digest(derived_key, str(counter).encode(), "sha256")
            for counter in count()
        )
        self._numbers = (
            int.from_bytes(block[offset : offset + 4])
            for block in blocks
            for offset in range(0, 32, 4)
        )

    def number(self) -> int:
        return next(self._numbers)

    def turned(self, position_options: Sequence[Sequence[str]]) -> list[Sequence[str]]:
        """Rotate each position's options by a random offset."""
        offsets = [self.number() % len(options) for options in position_options]
        return [
            options[offset:] + options[:offset]
            for options, offset in zip(position_options, offsets)
        ]


@dataclass(frozen=True)
class SurrogateFormat:
    """All values formed by choosing one option per position, indexed in mixed radix. ``finish`` adds any checksum."""

    places: Sequence[Sequence[str]]
    least_stride: int
    finish: Callable[[str], str] = str

    @cached_property
    def size(self) -> int:
        return math.prod(len(self.places[position]) for position in self._turning)

    @property
    def name(self) -> str:
        """An identifier shared by all formats with the same values, regardless of how their options are rotated."""
        return "".join(f"{min(options)}/{len(options)} " for options in self.places)

    def __getitem__(self, attempt: int) -> str:
        """Return the candidate for ``attempt``.

        The stride is coprime to ``size``, so ``size`` attempts produce every value exactly once.
        """
        parts = [options[0] for options in self.places]
        index = attempt and attempt * next(
            stride
            for stride in count(self.least_stride)
            if math.gcd(stride, self.size) == 1
        )
        for position in self._turning:
            index, digit = divmod(index, len(self.places[position]))
            parts[position] = self.places[position][digit]
        return self.finish("".join(parts))

    @cached_property
    def _turning(self) -> list[int]:
        return [
            position for position, options in enumerate(self.places) if len(options) > 1
        ][:MAX_VARYING_POSITIONS]


def build_surrogate_format(
    key: bytes, kind: str, value: str, name_surrogates: Mapping[str, str] | None = None
) -> SurrogateFormat:
    """Build the surrogate format for an entity other than a name.

    Names in the local part of an email address are replaced using ``name_surrogates``.
    """
    rng, finalize = KeyedRandom(key, kind, value), str
    match kind:
        case "email":
            mailbox, _, domain = value.rpartition("@")
            host, _, tld = domain.rpartition(".")
            mailbox_options = rng.turned(
                _mailbox_position_options(mailbox, name_surrogates or {})
            )
            host_options = KeyedRandom(key, "host", host).turned(
                _infer_character_classes(host)
            )
            return SurrogateFormat(
                [*mailbox_options, "@", *host_options, [f".{tld}"]], rng.number()
            )
        case "card":
            position_options = [value[0], *_infer_character_classes(value[1:-1])]
            finalize = lambda body: f"{body}{-luhn_remainder(body + '0') % 10}"
        case "iban":
            position_options = [[value[:2]], *_infer_character_classes(value[4:])]
            finalize = _with_iban_checksum
        case "ipv4":
            position_options = [
                options
                for octet in value.split(".")
                for options in (".", OCTETS[len(octet)])
            ][1:]
        case "ipv6":
            position_options = [
                value[0],
                *[char if char == ":" else "123456789abcdef" for char in value[1:]],
            ]
            finalize = _compress_ip_address
        case "phone":
            position_options = ["23456789", *_infer_character_classes(value[1:])]
        case "social_security":
            position_options = ["012345678", *_infer_character_classes(value[1:])]
        case _:
            position_options = _infer_character_classes(value)
    return SurrogateFormat(rng.turned(position_options), rng.number(), finalize)


def generate_surrogate_name(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Return the candidate surrogate name for ``attempt``.

    For a known given name, try known names of the same script and gender first. Fall back to synthetic names.
    """
    known_names = (
        GIVEN_NAMES[NAME_GROUPS[value]].split() if value in NAME_GROUPS else []
    )
    if attempt < len(known_names):
        return KeyedRandom(key, "listed", value).turned([known_names])[0][attempt]
    extra_syllables, attempt = divmod(
        attempt - len(known_names), ATTEMPTS_PER_NAME_LENGTH
    )
    rng = KeyedRandom(key, "name", value, extra_syllables)
    phonemes = _get_phonemes(value[0])
    endings = {
        "female_name": phonemes.female_endings,
        "male_name": phonemes.male_endings,
    }.get(kind, [""])
    stem_length = (
        max(len(value), phonemes.shortest) - len(endings[0]) + 2 * extra_syllables
    )
    # Alternate from the end of the stem so that a consonant precedes the ending.
    stem_options = [
        phonemes.vowels if remaining % 2 else phonemes.consonants
        for remaining in reversed(range(stem_length))
    ]
    return SurrogateFormat(rng.turned([*stem_options, endings]), rng.number())[attempt]


def substitute_letter(key: bytes, letter: str) -> str:
    """Return the next letter in a keyed cyclic permutation of its set, so letters in a set never collide.

    An accented initial maps to an unaccented one.
    """
    rotation = _letter_rotation(key)
    return (
        rotation.get(letter)
        or KeyedRandom(key, "letter", letter).turned(
            [_get_phonemes(letter).consonants]
        )[0][0]
    )


def segment_mailbox(letters: str) -> Iterator[tuple[str, ...]]:
    """Yield the candidate splits of a run of letters into names and initials, as in ``johnsmith`` or ``jsmith``."""
    yield (letters,)
    yield from (
        (letters[:i], letters[i:]) for i in range(1, len(letters)) if len(letters) > 3
    )


def _mailbox_position_options(
    mailbox: str, name_surrogates: Mapping[str, str]
) -> list[Sequence[str]]:
    position_options = []
    for token in (
        regex.findall(r"\p{L}+|\P{L}+", mailbox) if name_surrogates else [mailbox]
    ):
        matching_splits = (
            segments
            for segments in segment_mailbox(token)
            if all(len(s) == 1 or s in name_surrogates for s in segments)
        )
        for segment in next(matching_splits, [token]):
            position_options += (
                [[name_surrogates[segment]]]
                if segment in name_surrogates
                else _infer_character_classes(segment)
            )
    return position_options


def _infer_character_classes(value: str) -> list[str]:
    """Return the replacement options for each character.

    Digits map to digits, and letters to letters of the same case and script. Hexadecimal values stay hexadecimal.
    """
    latin_letters = (
        "abcdef"
        if len(value) >= 8 and set(value) <= set(string.hexdigits)
        else string.ascii_lowercase
    )

    def get_character_class(char: str) -> str:
        if not char.isalpha():
            return string.digits if char.isdigit() else char
        letters = latin_letters if char.isascii() else "".join(_get_phonemes(char)[:2])
        return letters.upper() if char.isupper() else letters

    return list(map(get_character_class, value))


def _with_iban_checksum(unchecked: str) -> str:
    country, account = unchecked[:2], unchecked[2:]
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"


def _compress_ip_address(address: str) -> str:
    return ipaddress.ip_address(address).compressed


@cache
def _get_phonemes(letter: str) -> PhonemeInventory:
    return PHONEMES_BY_SCRIPT[
        next(
            (
                script
                for script in PHONEMES_BY_SCRIPT
                if regex.match(rf"\p{{{script}}}", letter)
            ),
            "Latin",
        )
    ]


@cache
def _letter_rotation(key: bytes) -> dict[str, str]:
    rotation = {}
    for letters in LETTER_SETS:
        shuffled = sorted(
            letters, key=lambda letter: KeyedRandom(key, "order", letter).number()
        )
        rotation |= zip(shuffled, shuffled[1:] + shuffled[:1])
    return rotation
