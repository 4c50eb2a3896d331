"""Detect person names from word shape and context, since most names appear in no dictionary.

In cased scripts, each sequence of capitalised words, initials and particles is a candidate. Candidates are scored on an
adjacent title or cue phrase, mid-sentence capitalisation, occurrence in an email address, and each word that is not
*ordinary*. Ordinary words are derived from the corpus: they are the words that it often contains in lower case.
Chinese and Arabic names are detected from common family or given names, titles and cue phrases.

Each person is one mention whose *parts* are the words of the name. A detected name word is matched throughout its text.
"""

from __future__ import annotations

from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import factorize
from halfstar.llm.corpus import Columns, map_each_batch, text_column
from halfstar.llm.words import Words, byte_class, byte_class_mask
from halfstar.sources.scratch import materialize

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "alice anna barbara camille carmen claudia elena elizabeth emily emma fatima hannah helen isabel jane jennifer "
        "jessica julia karen laura linda lucia maria marie mary olivia patricia priya sarah sophie susan ursula"
    ),
    ("Latin", "male"): (
        "ahmed andrew antonio carlos charles daniel david george hans henry jacques james javier john joseph juan "
        "klaus lucas michael miguel nicolas oliver paul peter pierre rahul richard robert stefan steven thomas william"
    ),
    (
        "Cyrillic",
        "female",
    ): "анна дарья екатерина елена ирина мария наталья ольга светлана татьяна",
    (
        "Cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
    ("Greek", "female"): "αναστασία βασιλική δήμητρα ελένη κατερίνα μαρία",
    ("Greek", "male"): "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης",
    ("Arabic", "female"): "خديجة زينب سارة سلمى عائشة فاطمة ليلى مريم",
    ("Arabic", "male"): "أحمد إبراهيم حسين خالد طارق عثمان محمد محمود مصطفى يوسف",
}
NAME_GROUPS = {
    name: group for group, names in GIVEN_NAMES.items() for name in names.split()
}

# Honorifics, grouped by the gender they imply.
TITLES = {
    "male": "mr sir herr herrn monsieur sr señor господин السيد الدكتور الأستاذ الشيخ 先生",
    "female": "mrs ms miss frau madame mme mlle sra señora srta госпожа السيدة الدكتورة الأستاذة 女士 小姐 太太",
    "neutral": "dr prof professor 教授 博士 医生 老师 经理",
}
TITLE_GENDERS = {
    title: gender for gender, titles in TITLES.items() for title in titles.split()
}

# Suffixes used to infer the gender of a given name that is not in GIVEN_NAMES.
GIVEN_ENDINGS = {
    "female": "a ine ette elle ene beth lyn а я α ة",
    "male": "o us os son ton vin ert ald ick й ος",
}

# Gendered suffixes of Russian and Greek family names and patronymics. Only the stem identifies the person.
FAMILY_ENDINGS = "овна евна ович евич ова ева ина ская ов ев ин ский ος ου ης ας η"

# Lowercase particles that can appear inside a name.
PARTICLES = "al bin da de del della der di dos du el ibn la le ten ter van von"

# Cue phrases that often precede or follow a name.
LEADING_CUES = (
    "according to|attn|author|contact|dear|hello|i am|interviewed|je m'appelle|me llamo|mein name ist|met|name|name is|"
    "named|regards|signed|signed by|sincerely|thanked|written by|меня зовут"
)
TRAILING_CUES = "a dit|added|aged|asked|dijo|explained|replied|sagte|said|says|told|was born|wrote|сказал|сказала"

# Stop words that are excluded from names even when capitalised, regardless of corpus size.
FUNCTION_WORDS = (
    "a after an and as at but by dear for from he hello hi i if in it of on or our she so that the then there they "
    "this to we when with you monday tuesday wednesday thursday friday saturday sunday january february july september "
    "october november december"
)

# Words that mark a candidate as the name of an organisation, a work or a place.
INSTITUTION_WORDS = (
    "academy agency airport association avenue bank center centre city college committee commons company corp "
    "corporation council county department foundation gmbh group hospital hotel inc institute island lake las licence "
    "license los ltd ministry museum new republic river road saint san santa school society states street university"
)

# The most common Chinese family names, traditional forms of the most frequent ones, and the cues around a name.
CHINESE_SURNAMES = (
    "王李张刘陈杨黄赵吴周徐孙马朱胡郭何高林罗郑梁谢宋唐许韩冯邓曹彭曾肖田董袁潘于蒋蔡余杜叶程苏魏吕丁任沈"
    "姚卢姜崔钟谭陆汪范金石廖贾夏韦付方白邹孟熊秦邱江尹薛闫段雷侯龙史陶黎贺顾毛郝龚邵万钱严覃武戴莫孔向汤",
    "張劉陳楊黃趙吳孫馬羅鄭謝",
)
CHINESE_LEADING_CUES = "我叫|名叫|我是|姓名|联系人|联系|作者"
CHINESE_TRAILING_CUES = "说|表示|认为"

# Particles that link the parts of an Arabic name, and stop words that terminate one.
ARABIC_PARTICLES = "بن|بنت|أبو|عبد"
ARABIC_FUNCTION_WORDS = (
    "في|من|إلى|على|عن|مع|أن|إن|هو|هي|قال|قالت|كان|كانت|الذي|التي|أمس|اليوم"
)

# Score threshold and evidence weights for candidates. A title or a known given name bypasses the threshold.
MIN_NAME_SCORE = 4
EVIDENCE_WEIGHTS = {
    "unusual word": 2,
    "in a mailbox": 2,
    "initial": 1,
    "phrase": 2,
    "unexplained capitals": 2,
}

# Longer candidates are treated as headings, and shorter all-caps words as abbreviations.
MAX_NAME_WORDS = 4
MIN_ALL_CAPS_LETTERS = 4

# A word is ordinary unless its ratio of mid-sentence capitalised to lowercase occurrences exceeds this value.
CAPITALS_RATIO = 4


def _build_alternation(words: str, script: str = "") -> str:
    return "|".join(word for word in words.split() if regex.match(script, word))


_ALL_TITLES = " ".join(TITLE_GENDERS)
_ALL_GIVEN = " ".join(NAME_GROUPS)
_CAPITALISED_WORD = r"\p{Lu}[\p{Ll}\p{M}]{1,30}"
_TOKEN = regex.compile(
    rf"(?<![\w@/])(?:(?:\p{{Lu}}['’]|Ma?c|[ae]l-)?{_CAPITALISED_WORD}(?:-\p{{Lu}}\p{{Ll}}{{1,30}})?\b"
    r"|(?:\p{Lu}['’])?\p{Lu}{2,30}(?:-\p{Lu}{2,30})?\b|\p{Lu}(?=\.))(?![@/]|\.\w{2})"
)
_GAP = regex.compile(rf" (?:(?:{_build_alternation(PARTICLES)}) ){{0,2}}")
_GAP_AFTER_ABBREVIATION = regex.compile(rf"\.|\.?{_GAP.pattern}")
_IN_SENTENCE = regex.compile(r"(?<=[\p{Ll}\p{N},;:] [(\"“]?)")
_LEADING_CUE = regex.compile(rf"(?<=\b(?i:{LEADING_CUES})[,:]?\s{{1,4}})")
_TRAILING_CUE = regex.compile(
    rf",? (?:(?:{TRAILING_CUES})\b|<\w[\w.+-]*@|\(?[1-9][0-9][,)] )"
)
_MAILBOX = regex.compile(r"@(?<=\b([\w.+-]{1,64})@)")
_FAMILY_ENDING = regex.compile(rf"(?<=...)(?:{_build_alternation(FAMILY_ENDINGS)})$")
_CLOSING = byte_class(rb"""[.,;:!?)"']""")
_SENTENCE_END = byte_class(rb"[.:!?\n]")
_FUNCTION_WORDS = set(FUNCTION_WORDS.split())
_INSTITUTION_WORDS = set(INSTITUTION_WORDS.split())

_HAN, _ARABIC = r"\p{Han}", r"\p{Arabic}"
_HAN_TITLE = rf"(?P<title>{_build_alternation(_ALL_TITLES, _HAN)})"
_CHINESE_NAME = regex.compile(
    rf"[{''.join(CHINESE_SURNAMES)}](?:{_HAN}{{0,2}}?(?={_HAN_TITLE})|{_HAN}{{1,2}}?(?={CHINESE_TRAILING_CUES})"
    rf"|(?<!{_HAN}.){_HAN}{{1,2}}(?!{_HAN})|(?<=(?:{CHINESE_LEADING_CUES}).){_HAN}(?:(?![的是和在]){_HAN})?)"
)
_ARABIC_GIVEN = rf"(?P<word>{_build_alternation(_ALL_GIVEN, _ARABIC)})\b"
_ARABIC_WORD = rf"(?P<word>(?!(?:{ARABIC_FUNCTION_WORDS}|{ARABIC_PARTICLES})\b){_ARABIC}{{2,20}})\b"
_ARABIC_NAME = regex.compile(
    rf"\b(?:(?P<title>{_build_alternation(_ALL_TITLES, _ARABIC)}) {_ARABIC_WORD}|عبد {_ARABIC_WORD}|{_ARABIC_GIVEN})"
    rf"(?:(?: (?:{ARABIC_PARTICLES}))+ {_ARABIC_WORD}| {_ARABIC_GIVEN})*(?: (?!و){_ARABIC_WORD})?(?: (?=ال){_ARABIC_WORD})?"
)

# Only texts that match one of these patterns can contain a name.
_PREFILTER_PATTERNS = (
    rf"\p{{Lu}}(?:[\p{{L}}\p{{M}}]*|\.)(?: (?:{_build_alternation(PARTICLES)}))* (?:[ae]l-)?\p{{Lu}}",
    rf"\p{{Lu}}\.\p{{Lu}}|, \p{{Lu}}\.|<\S+@|{_HAN}|{_ARABIC}",
    "|".join(
        form for name in NAME_GROUPS for form in (name.capitalize(), name.upper())
    ),
    rf"(?i:{'|'.join(TITLE_GENDERS)}|{LEADING_CUES})[.,:]?\s*(?:(?:{_build_alternation(PARTICLES)})[ -])*\p{{Lu}}",
    rf" (?:{TRAILING_CUES}|\(?[1-9][0-9][,)] )",
)


class Mention(NamedTuple):
    """A text span. Mentions with the same ``kind`` and ``value`` refer to the same entity, regardless of surface form.

    Only a ``person`` has ``parts``: names of kind ``female_name``, ``male_name`` or ``neutral_name``, single
    characters from a closed set (``letter``), and initials (``initial``) whose value is the name they abbreviate.
    """

    start: int
    end: int
    kind: str
    value: str
    parts: tuple[Mention, ...] = ()


class Token(NamedTuple):
    start: int
    end: int
    written: str
    word: str

    @property
    def is_initial(self) -> bool:
        return len(self.written) == 1

    @property
    def stem(self) -> str:
        return (
            self.word
            if self.word.isascii() or self.word in NAME_GROUPS
            else _FAMILY_ENDING.sub("", self.word)
        )


@dataclass
class NameCandidate:
    """Consecutive capitalised tokens and the gender of the preceding title, if any."""

    tokens: list[Token] = field(default_factory=list)
    title: str | None = None


class NameSearch:
    """Person name detection for a single text."""

    def __init__(self, text: str):
        self.text = text

    def doubtful_words(self) -> set[str]:
        """Return the lowercased ambiguous words that ``people`` needs to look up in the set of ordinary words."""
        candidates = (
            candidate
            for candidate in self._runs
            if len(candidate.tokens) > 1 or self._name_in(candidate, ())
        )
        return {token.word for candidate in candidates for token in candidate.tokens}

    def people(self, ordinary_words: Container[str]) -> Iterator[Mention]:
        """Yield every person mention, including partial mentions of names detected elsewhere in the text."""
        names = [self._name_in(candidate, ordinary_words) for candidate in self._runs]
        kind_by_stem, given_names = {}, {}
        for candidate, name in sorted(
            zip(self._runs, names), key=lambda pair: pair[0].title is None
        ):
            for token in name:
                if not token.is_initial:
                    kind_by_stem.setdefault(
                        token.stem,
                        _classify_name_part(
                            token.word, candidate.title, token == name[0] != name[-1]
                        ),
                    )
                    given_names.setdefault((token.word[0], name[-1].stem), token.stem)

        def build_name_part(token: Token, family_name: Token) -> Mention:
            if not token.is_initial:
                suffix_length = len(token.word) - len(token.stem)
                return Mention(
                    token.start,
                    token.end - suffix_length,
                    kind_by_stem[token.stem],
                    token.stem,
                )
            if (
                expanded_name := given_names.get(
                    (token.word, family_name.stem), family_name.stem
                )
            ) != family_name.stem:
                return Mention(token.start, token.end, "initial", expanded_name)
            return Mention(token.start, token.end, "letter", token.word)

        def is_repeat_mention(token: Token) -> bool:
            return token.stem in kind_by_stem and (
                token.word not in ordinary_words or self._in_sentence(token)
            )

        for candidate, name in zip(self._runs, names) if kind_by_stem else ():
            stems = {token.stem for token in candidate.tokens if not token.is_initial}
            if (
                not name
                and len(candidate.tokens) > 1
                and stems
                and stems <= kind_by_stem.keys()
            ):
                name = candidate.tokens
            for tokens in [name] + [
                [token]
                for token in sorted(set(candidate.tokens) - set(name))
                if is_repeat_mention(token)
            ]:
                if tokens:
                    yield _build_person_mention(
                        [build_name_part(token, tokens[-1]) for token in tokens],
                        max(tokens).end,
                    )
        if not self.text.isascii():
            yield from self._uncased_people()

    @cached_property
    def _runs(self) -> list[NameCandidate]:
        """Name candidates, split at titles and function words. ``Smith, John`` is merged, with the family name last."""
        candidates, gap_pattern, prev_end = [], None, 0
        for match in _TOKEN.finditer(self.text):
            token = Token(*match.span(), match[0], match[0].lower())
            if not (
                gap_pattern and gap_pattern.fullmatch(self.text, prev_end, token.start)
            ):
                candidates.append(NameCandidate())
            if token.word in TITLE_GENDERS and (
                token.written.istitle() or self.text.startswith(".", token.end)
            ):
                gender = TITLE_GENDERS[token.word]
                candidates.append(
                    NameCandidate(
                        title=(
                            gender == "neutral"
                            and not candidates[-1].tokens
                            and candidates[-1].title
                        )
                        or gender
                    )
                )
                gap_pattern = (
                    _GAP_AFTER_ABBREVIATION
                    if len(token.word) < 4 or token.word in ("prof", "srta")
                    else _GAP
                )
            elif token.word in _FUNCTION_WORDS and not token.is_initial:
                gap_pattern = None
            else:
                candidates[-1].tokens.append(token)
                gap_pattern = _GAP_AFTER_ABBREVIATION if token.is_initial else _GAP
            prev_end = token.end

        merged = []
        for candidate in (candidate for candidate in candidates if candidate.tokens):
            if merged and self._is_inverted(merged[-1], candidate):
                merged[-1].tokens[:0] = candidate.tokens
            else:
                merged.append(candidate)
        return merged

    def _is_inverted(
        self, family_name: NameCandidate, given_name: NameCandidate
    ) -> bool:
        first = given_name.tokens[0]
        last = family_name.tokens[-1]
        if (
            len(family_name.tokens) > 1
            or first.start != last.end + 2
            or not self.text.startswith(", ", last.end)
        ):
            return False
        has_evidence = (
            first.word in NAME_GROUPS
            or first.is_initial
            or bool(_LEADING_CUE.match(self.text, last.start))
        )
        return (
            has_evidence
            and last.word not in NAME_GROUPS
            and all(token.is_initial for token in given_name.tokens[1:])
        )

    def _name_in(
        self, candidate: NameCandidate, ordinary_words: Container[str]
    ) -> list[Token]:
        """Return the candidate's tokens that form a name, or an empty list if there are none."""
        tokens = candidate.tokens
        institution_indices = [
            i for i, token in enumerate(tokens) if token.word in _INSTITUTION_WORDS
        ]
        anchor = (
            0
            if candidate.title
            else next(
                (i for i, token in enumerate(tokens) if token.word in NAME_GROUPS), None
            )
        )
        if (
            institution_indices
            or sum(not token.is_initial for token in tokens) > MAX_NAME_WORDS
        ):
            if anchor is None:
                return []
            end_indices = [
                i
                for i, token in enumerate(tokens)
                if i > anchor + 1 and token.word in ordinary_words
            ]
            tokens = tokens[
                anchor : min(
                    [
                        len(tokens),
                        *end_indices,
                        *[i for i in institution_indices if i > anchor],
                    ]
                )
            ]
        elif not candidate.title:
            # Keep a leading ordinary word as the given name only if nothing else explains its capitalisation.
            while len(tokens) > 1 and self._is_ordinary(tokens[0], ordinary_words):
                if (
                    len(tokens) == 2
                    and self._in_sentence(tokens[0])
                    and tokens[1].word not in NAME_GROUPS
                ):
                    break
                tokens = tokens[1:]
        has_word = not all(token.is_initial for token in tokens)
        return (
            tokens
            if has_word
            and (
                anchor is not None
                or self._points(tokens, ordinary_words) >= MIN_NAME_SCORE
            )
            else []
        )

    def _points(self, tokens: list[Token], ordinary_words: Container[str]) -> int:
        words = [token for token in tokens if not token.is_initial]
        has_abbreviation = any(
            token.written.isupper() and len(token.word) < MIN_ALL_CAPS_LETTERS
            for token in words
        )
        unusual_words = [
            token
            for token in words
            if token.word not in ordinary_words and not has_abbreviation
        ]
        has_unexplained_capital = tokens[0] in unusual_words or self._in_sentence(
            min(tokens)
        )
        evidence = {
            "unusual word": len(unusual_words),
            "in a mailbox": sum(token.word in self._mailbox_words for token in words)
            * (len(words) > 1),
            "initial": len(tokens) - len(words),
            "phrase": bool(
                _LEADING_CUE.match(self.text, min(tokens).start)
                or _TRAILING_CUE.match(self.text, max(tokens).end)
            ),
            "unexplained capitals": len(tokens) > 1
            and len(unusual_words) > 0
            and has_unexplained_capital,
        }
        return sum(
            EVIDENCE_WEIGHTS[feature] * count for feature, count in evidence.items()
        )

    def _is_ordinary(self, token: Token, ordinary_words: Container[str]) -> bool:
        has_evidence = (
            token.is_initial
            or token.word in NAME_GROUPS
            or token.word in self._mailbox_words
        )
        return token.word in ordinary_words and not has_evidence

    def _in_sentence(self, token: Token) -> bool:
        return bool(_IN_SENTENCE.match(self.text, token.start))

    @cached_property
    def _mailbox_words(self) -> set[str]:
        local_parts = _MAILBOX.findall(self.text) if "@" in self.text else []
        return set(regex.findall(r"\p{L}{2,}", " ".join(local_parts).lower()))

    def _uncased_people(self) -> Iterator[Mention]:
        chinese_name_genders = {}
        for match in _CHINESE_NAME.finditer(self.text):
            if len(match[0]) == 1:
                yield _build_person_mention(
                    [Mention(*match.span(), "letter", match[0])], match.end()
                )
            else:
                chinese_name_genders[match[0]] = chinese_name_genders.get(
                    match[0]
                ) or TITLE_GENDERS.get(match["title"])
        for match in (
            regex.finditer(r"\L<names>", self.text, names=chinese_name_genders)
            if chinese_name_genders
            else ()
        ):
            (start, end), name = match.span(), match[0]
            given_name = Mention(
                start + 1,
                end,
                _classify_name_part(name[1:], chinese_name_genders[name], True),
                name[1:],
            )
            yield _build_person_mention(
                [Mention(start, start + 1, "letter", name[0]), given_name], end
            )

        for match in _ARABIC_NAME.finditer(self.text):
            words, title_gender = match.captures("word"), TITLE_GENDERS.get(
                match["title"]
            )
            kinds = [
                _classify_name_part(word, title_gender, i == 0)
                for i, word in enumerate(words)
            ]
            yield _build_person_mention(
                list(
                    map(Mention, match.starts("word"), match.ends("word"), kinds, words)
                ),
                match.end(),
            )


def iter_name_searches(texts: pa.Array) -> Iterator[tuple[int, NameSearch]]:
    """Yield the row index and a ``NameSearch`` for each text that passes the prefilter."""
    match_masks = [
        pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
        for pattern in _PREFILTER_PATTERNS
    ]
    return (
        (row, NameSearch(texts[row].as_py()))
        for row in np.flatnonzero(np.any(match_masks, axis=0)).tolist()
    )


def doubtful_words(texts: pa.Array) -> tuple[list[int], list[str]]:
    """Return parallel lists of row indices and ambiguous words, which may be either names or ordinary words."""
    row_words = [
        (row, word)
        for row, search in iter_name_searches(texts)
        for word in sorted(search.doubtful_words())
    ]
    return [row for row, _ in row_words], [word for _, word in row_words]


def find_ordinary_words(docs: DataFrame) -> DataFrame:
    """Return a ``key`` column of the ambiguous words that corpus-wide case counts classify as ordinary."""
    texts = docs.select(text_column())
    counts_df = map_each_batch(
        texts, _count_cases, "key string, lower long, capital long, doubtful boolean"
    )
    totals_df = counts_df.groupBy("key").agg(
        F.sum("lower").alias("lower"),
        F.sum("capital").alias("capital"),
        F.max("doubtful").alias("doubtful"),
    )
    return materialize(
        totals_df.where(
            f"doubtful AND lower > 0 AND capital <= {CAPITALS_RATIO} * lower"
        ).select("key")
    )


def _count_cases(batch: pa.RecordBatch) -> Columns:
    """Count each word's lowercase and mid-sentence capitalised occurrences, and flag ambiguous words."""
    words = Words.of(batch["text"])
    ends_sentence = byte_class_mask(words.data + b"\n", _SENTENCE_END)
    starts_sentence = np.append(
        True, ends_sentence[words.ends - 1] | ends_sentence[words.ends]
    )
    starts_sentence[words.bounds] = True
    stripped_words = Words(
        words.data,
        words.starts,
        words.ends - byte_class_mask(words.data, _CLOSING)[words.ends - 1],
        words.bounds,
    )
    codes, first_indices = factorize(stripped_words.hashes)
    distinct_words = stripped_words.strings(first_indices)
    is_word, is_lower, is_title = (
        predicate(distinct_words).to_numpy(zero_copy_only=False)
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_lower, pc.utf8_is_title)
    )
    lower_counts = np.bincount(codes) * is_lower
    capital_counts = (
        np.bincount(codes[~starts_sentence[:-1]], minlength=len(first_indices))
        * is_title
    )
    counted_indices = np.flatnonzero(is_word & (lower_counts + capital_counts > 0))

    ambiguous_words = pa.array(
        sorted(set(doubtful_words(batch["text"])[1])), pa.string()
    )
    keys = pa.concat_arrays(
        [pc.utf8_lower(distinct_words.take(counted_indices)), ambiguous_words]
    )
    zero_counts = np.zeros(len(ambiguous_words), np.int64)
    is_ambiguous = np.arange(len(keys)) >= len(counted_indices)
    return (
        keys,
        np.append(lower_counts[counted_indices], zero_counts),
        np.append(capital_counts[counted_indices], zero_counts),
        is_ambiguous,
    )


def _classify_name_part(
    word: str, title_gender: str | None, is_given_name: bool
) -> str:
    """Return a name part's gendered kind. Known names use their listed gender; other given names use the title, then the suffix."""
    if word in NAME_GROUPS:
        return f"{NAME_GROUPS[word][1]}_name"
    suffix_genders = (
        gender
        for gender, suffixes in GIVEN_ENDINGS.items()
        if word.endswith(tuple(suffixes.split()))
    )
    gender = (
        title_gender
        if title_gender in GIVEN_ENDINGS
        else next(suffix_genders, "neutral")
    )
    return f"{gender if is_given_name else 'neutral'}_name"


def _build_person_mention(parts: list[Mention], end: int) -> Mention:
    """Build a ``person`` mention from ``parts``, which are expected to have the family name last."""
    return Mention(
        min(parts).start,
        end,
        "person",
        " ".join(part.value for part in parts),
        tuple(sorted(parts)),
    )
