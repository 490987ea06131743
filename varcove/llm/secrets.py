"""Secrets in texts: fixed patterns plus a linear-chain conditional random field.

The patterns find assignments to telling names, access keys and long hex strings.
The random field tags words as the begin of a secret, its inside, or outside, from
the word's form, from telling words beside it and from its file: what kind the whole text
looks like, and columns such as its source and language. So it finds values that no pattern describes. It is trained here: made-up
secrets of many kinds, some of several words, and harmless words that resemble them, are
placed in passages of the given texts, so the truth is known.

Every word may belong to a secret. A word's score depends on it and its neighbours
only and is computed once for each distinct word. Words whose score is so low that no
neighbour's tag could make them a secret are outside; they cut a text into short
runs, and decoding those by Viterbi gives the same tags as decoding the text.
"""

from __future__ import annotations

import base64
import itertools
import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varcove.llm.words import words
from varcove.sources.tables import read_table

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "learned")

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGE = "\"'`,;()[]{}<>|"
#: A name and the value it is given within one word.
NAMED = re.compile(r"""([^\s:=]{1,40})["']?[:=]+["']?(?!//)(.+)""", re.S)
NAME_END = re.compile(r"[_.-]")
#: Words beside which secrets stand.
CUES = frozenset(
    "password passwd pwd pass passcode passphrase pw secret token key apikey api_key access_key auth authorization bearer"
    " credential credentials login passwort kennwort contraseña clave senha motdepasse mdp".split()
)
ADDRESS = re.compile(r"(?:https?://|www\.)[^@]*|[\w.+-]+@[\w-]+(?:\.[\w-]+)+|(?:\.{0,2}/)?[\w.-]+(?:/[\w.-]+)+/?")
#: Words of real texts that may be secrets nobody has labelled.
UNSURE = re.compile(r"(?=.*[0-9])(?=.*[^\W\d_]).{12,}|(?=.*[^\W\d_])(?=.*[!@#$%^&*+=~]).{8,}", re.S)
CLASSES = {c: k for k, group in {"a": string.ascii_lowercase, "A": string.ascii_uppercase, "0": string.digits}.items() for c in map(ord, group)}
#: Signs that are common in code and settings and rare in prose.
CODE_SIGNS = "{}();=<>_"
PLACES = 12
PASSAGES = 5_000
MOST_WORDS = 1_000_000
OUTSIDE, BEGIN, INSIDE = range(3)
FORBIDDEN = -1e9


Span = tuple[int, int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end, start of the secret value) of every pattern match, in order."""
    found = []
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found)


def value_place(word: str) -> tuple[int, int]:
    """Where in ``word`` the value stands that would be secret: without quotes, brackets and a name before it."""
    start = len(word) - len(word.lstrip(EDGE))
    end = len(word.rstrip(EDGE))
    if end > start and word[end - 1] in ".:?":
        end -= 1
    if "=" in word or ":" in word:
        named = NAMED.fullmatch(word, start, end)
        if named:
            start = named.start(2)
    return start, max(start, end)


def cue(word: str) -> str:
    """What ``word`` tells about the words after it; empty for most words."""
    core = word.strip(EDGE + ":=.").lower()
    sign = word[-1:] if word[-1:] in (":", "=") else ""
    if core in CUES or NAME_END.split(core)[-1] in CUES:
        return "cue" + sign
    return "sign" if sign and not core else "is" if core in ("is", "ist", "es", "est", "was") else ""


def text_traits(size: int, signs: int, breaks: int) -> tuple[str, str]:
    """What a text of ``size`` characters is like: its share of code signs, and the length of its lines."""
    return f"code {min(50 * signs // max(size, 1), 3)}", f"lines {min(size // (breaks + 1) // 40, 3)}"


class Letters:
    """How unusual pairs of neighbouring characters are, learned from words."""

    def __init__(self, seen: list[str]) -> None:
        pairs, firsts = Counter(), Counter()
        for word in seen:
            low = word.strip(EDGE + ".:?!").lower()
            pairs.update(map("".join, zip(low, low[1:])))
            firsts.update(low[:-1])
        self.bits = {p: -math.log2((n + 0.2) / (firsts[p[0]] + 10)) for p, n in pairs.items()}

    def surprise(self, word: str) -> float:
        """Mean bits per pair of characters."""
        low = word.lower()
        return sum([self.bits.get(a + b, 9.0) for a, b in zip(low, low[1:])]) / max(len(low) - 1, 1)


def word_features(word: str, letters: Letters) -> tuple[str, ...]:
    """What the tagger sees of one word itself."""
    start, end = value_place(word)
    value = word[start:end]
    odd, size = min(int(letters.surprise(value)), 9), min(len(value) // 3, 10)
    if value.isalpha() and value[1:].islower():
        form = "word"
        more = ()
    else:
        classes = "".join([CLASSES.get(ord(c), "u" if c.isalpha() else "-") for c in value])
        turns = sum(a != b for a, b in zip(classes, classes[1:]))
        form = "".join(sorted(set(classes)))
        more = (
            f"turns {min(turns, 12)}", f"form {form} turns {min(turns, 6)}", f"distinct {min(len(set(value)) // 3, 8)}",
            f"address {bool(ADDRESS.fullmatch(value))}", f"login {'://' in value and '@' in value}",
            f"signs {''.join(sorted(set(value) & set('!@#$%^&*+=~')))[:2]}", f"digits {4 * classes.count('0') // max(len(value), 1)}",
        )
    named = f"named {cue(word[:start])}" if start and word[start - 1] in ":=\"'" and start > 1 else "bare"
    return ("any", f"size {size}", f"odd {odd}", f"form {form}", f"form {form} size {size}", f"form {form} odd {odd}", named, f"{named} {form}", *more)


def trait_feature(trait: str, features: tuple[str, ...]) -> str:
    """A word of this form in a text like that."""
    return f"{trait} {features[3]}"


def neighbour_features(word: str) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """What it tells the tagger that ``word`` stands one place before, or two."""
    told = cue(word)
    return ((f"before {told}",), (f"before that {told}",)) if told else ((), ())


def value_size(word: str) -> int:
    start, end = value_place(word)
    return end - start


def likeness(same: np.ndarray, forms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Along the last axis, whether a word has the form (2) and the length (1) of the one before it, added up.

    A repeated word (equal numbers in ``same``) is not taken for a further part of a secret.
    """
    out = np.zeros(forms.shape, np.int64)
    equal = lambda x: x[..., 1:] == x[..., :-1]
    out[..., 1:] = np.where(equal(same), 0, 2 * equal(forms) + equal(sizes))
    return out


class Tagger:
    """Linear-chain conditional random field over the words of a text.

    Begin and inside of a secret share their weights. They differ in the moves between
    tags, and in what it tells for inside that a word is like the one before it in form and
    length. Before and after a text the state is outside; inside never follows outside.
    """

    def __init__(self, letters: Letters) -> None:
        self.letters = letters
        self.weights: dict[str, float] = {}
        self.moves = np.zeros((3, 3))
        self.moves[OUTSIDE, INSIDE] = FORBIDDEN
        self.alike = np.zeros(4)
        self.traits: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        self.least, self.telling = self.least_score(), self.telling_score()
        self.known: dict[str, int] = {}
        self.forms: dict[str, int] = {}
        self.table = np.empty((0, 5))
        self.in_text = np.empty((0, len(self.traits)))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "forms", "table", "in_text")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def _row(self, word: str) -> tuple[float, ...]:
        """What ``table`` keeps of a word: its own score, what it adds to the next two, its form and length."""
        total = lambda names: sum([self.weights.get(f, 0.0) for f in names]) if names else 0.0
        seen = word_features(word, self.letters)
        form = self.forms.setdefault(seen[3], len(self.forms))
        if form == len(self.in_text):
            self.in_text = np.vstack([self.in_text, [self.weights.get(trait_feature(t, seen), 0.0) for t in self.traits]])
        return (total(seen), *map(total, neighbour_features(word)), form, value_size(word))

    def numbered(self, text_words: list[str]) -> np.ndarray:
        """Each word's row in ``table``, which gets the words it lacks."""
        if len(self.known) > MOST_WORDS:
            self._forget()
        known, before = self.known, len(self.known)
        own = np.array([known.setdefault(w, len(known)) for w in text_words], np.int64)
        if len(known) > before:
            late = np.flatnonzero(own >= before)
            first = late[np.unique(own[late], return_index=True)[1]]
            new = [self._row(text_words[i]) for i in first.tolist()]
            if len(known) > len(self.table):
                self.table = np.concatenate([self.table[:before], np.zeros((2 * len(known) - before, 5))])
            self.table[before : len(known)] = new
        return own

    def scores(self, own: np.ndarray, traits: tuple[str, ...]) -> np.ndarray:
        """How much each word (its row in ``table``) of a text with these traits looks like a secret rather than not."""
        out = self.table[own, 0]
        out[1:] += self.table[own[:-1], 1]
        out[2:] += self.table[own[:-2], 2]
        forms = self.table[own, 3].astype(np.int64)
        for trait in traits:
            if trait in self.traits:
                out += self.in_text[forms, self.traits[trait]]
        return out

    def least_score(self) -> float:
        """A word that scores less is outside, whatever stands beside it."""
        m, most = self.moves, 0.0
        for a, x, b, c in itertools.product(range(3), (BEGIN, INSIDE), range(3), range(3)):
            instead = BEGIN if b == INSIDE else b
            lost = max(self.alike.max(), 0) if b == INSIDE else 0
            most = max(most, m[a, x] + m[x, b] + m[b, c] - m[a, OUTSIDE] - m[OUTSIDE, instead] - m[instead, c] + lost)
        return -most

    def telling_score(self) -> float:
        """Where no word scores as much, all are outside: each would cost more than it gives."""
        m = self.moves - self.moves[OUTSIDE, OUTSIDE]
        return -max(0.0, m[OUTSIDE, BEGIN] + m[BEGIN:, OUTSIDE].max(), m[BEGIN:, BEGIN:].max())

    def decode(self, emit: np.ndarray) -> list[int]:
        """The likeliest tags, by Viterbi."""
        best, back = emit[0] + self.moves[OUTSIDE], []
        for row in emit[1:]:
            through = best[:, None] + self.moves
            back.append(through.argmax(axis=0))
            best = through.max(axis=0) + row
        tags = [int((best + self.moves[:, OUTSIDE]).argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def spans(self, text: str, about: tuple[str, ...] = ()) -> list[tuple[int, int]]:
        """Start and end of every secret value in ``text``, whose file has the further traits ``about``."""
        own = self.numbered(WORD.findall(text))
        begin = self.scores(own, (*text_traits(len(text), sum(map(text.count, CODE_SIGNS)), text.count("\n")), *about))
        if not len(own) or begin.max() + max(self.alike.max(), 0) < self.telling:
            return []
        inside = begin + self.alike[likeness(own, *self.table[own, 3:5].T)]
        scores, best = np.stack([np.zeros(len(own)), begin, inside], axis=1), np.maximum(begin, inside)
        open_ = np.flatnonzero(best >= self.least)
        runs = np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1)
        places = [m.span() for m in WORD.finditer(text)]
        found: list[tuple[int, int]] = []
        for run in runs:
            if not len(run) or best[run].max() < self.telling:
                continue
            for i, tag in zip(run.tolist(), self.decode(scores[run])):
                if tag != OUTSIDE:
                    at = places[i][0]
                    start, end = value_place(text[at : places[i][1]])
                    found.append((found.pop()[0] if tag == INSIDE else at + start, at + end))
        return [(start, end) for start, end in found if start < end]

    def fit(self, passages: list[tuple[list[str], list[int], tuple[str, ...]]], rounds: int = 70, rate: float = 0.5, decay: float = 1e-4) -> "Tagger":
        """Raise the likelihood of the tags of all passages together; each comes with its text's traits.

        Expected tags come from forward and backward sums; steps follow AdaGrad.
        """
        names: dict[str, int] = {}
        width, n = max(len(p) for p, _, _ in passages), len(passages)
        cells, used = [], []
        truth, real = np.zeros((n, width), np.int64), np.zeros((n, width), bool)
        known, (same, forms, sizes) = {}, np.zeros((3, n, width))
        for row, (passage, tags, traits) in enumerate(passages):
            told = [neighbour_features(w) for w in passage]
            truth[row, : len(tags)], real[row, : len(tags)] = tags, True
            for i, word in enumerate(passage):
                own = word_features(word, self.letters)
                same[row, i], forms[row, i] = (known.setdefault(x, len(known)) for x in (word, own[3]))
                sizes[row, i] = value_size(word)
                seen = [*own, *(told[i - 1][0] if i else ()), *(told[i - 2][1] if i > 1 else ()), *(trait_feature(t, own) for t in traits)]
                used += [names.setdefault(f, len(names)) for f in seen]
                cells += [row * width + i] * len(seen)
        cells, used = np.array(cells), np.array(used)
        weights, spread, move_spread = np.zeros(len(names)), np.full(len(names), 1e-8), np.full((3, 3), 1e-8)
        like, like_spread = likeness(same, forms, sizes), np.full(4, 1e-8)
        join = lambda x, axis: np.logaddexp.reduce(x, axis=axis)
        hits = np.zeros((3, 3))
        before = np.hstack([np.zeros((n, 1), np.int64), truth])
        np.add.at(hits, (before, np.hstack([truth, np.zeros((n, 1), np.int64)])), 1)
        for _ in range(rounds):
            score = np.where(real, np.bincount(cells, weights[used], n * width).reshape(n, width), FORBIDDEN)
            emit = np.stack([np.zeros((n, width)), score, score + self.alike[like]], axis=2)
            ahead = [emit[:, 0] + self.moves[OUTSIDE]]
            for i in range(1, width):
                ahead.append(join(ahead[-1][:, :, None] + self.moves, 1) + emit[:, i])
            behind = [np.broadcast_to(self.moves[:, OUTSIDE], (n, 3))]
            for i in range(width - 1, 0, -1):
                behind.append(join(self.moves + (emit[:, i] + behind[-1])[:, None, :], 2))
            behind.reverse()
            total = join(ahead[-1] + behind[-1], 1)
            share = np.stack([np.exp(a + b - total[:, None]) for a, b in zip(ahead, behind)], axis=1)
            wrong = ((truth > 0) - share[:, :, 1:].sum(axis=2)) * real
            g = np.bincount(used, wrong.ravel()[cells], len(names)) - decay * n * weights
            spread += g * g
            weights += rate * g / np.sqrt(spread)
            g = np.bincount(like.ravel(), (((truth == INSIDE) - share[:, :, INSIDE]) * real).ravel(), 4) - decay * n * self.alike
            like_spread += g * g
            self.alike += rate * g / np.sqrt(like_spread)
            g = hits.copy()
            g[OUTSIDE] -= np.exp(ahead[0] + behind[0] - total[:, None]).sum(axis=0)
            g[:, OUTSIDE] -= np.exp(ahead[-1] + behind[-1] - total[:, None]).sum(axis=0)
            for i in range(1, width):
                g -= np.exp(ahead[i - 1][:, :, None] + self.moves + (emit[:, i] + behind[i] - total[:, None])[:, None, :]).sum(axis=0)
            g -= decay * n * np.where(self.moves > FORBIDDEN, self.moves, 0)
            move_spread += g * g
            step = rate * g / np.sqrt(move_spread)
            step[OUTSIDE, INSIDE] = 0
            self.moves += step
        self.weights = dict(zip(names, weights.tolist()))
        self.traits = {t: i for i, t in enumerate(sorted({t for _, _, traits in passages for t in traits}))}
        self._forget()
        return self


def made_up_secret(pick: random.Random) -> tuple[str, bool]:
    """An invented secret of one or more words, and whether it is telling without a word that names it."""
    some = lambda letters, least, most: "".join(pick.choices(letters, k=pick.randint(least, most)))
    alnum, signs = string.ascii_letters + string.digits, "!@#$%^&*+=~-_?"
    coded = lambda least, most: base64.b64encode(pick.randbytes(pick.randint(least, most))).decode()
    syllables = lambda: "".join(pick.choice("bcdfghklmnprstvw") + pick.choice("aeiou") for _ in range(pick.randint(2, 4)))
    kind = pick.randrange(11)
    if kind == 0:
        return some(string.ascii_lowercase, 2, 5) + pick.choice("_-") + pick.choice(["", "live_", "test-"]) + some(alnum, 16, 50), True
    if kind == 1:
        return coded(15, 48), True
    if kind == 2:
        return some(pick.choice(["0123456789abcdef", "0123456789ABCDEF"]), 20, 64), True
    if kind == 3:
        return ".".join(["eyJ" + some(alnum, 15, 40), "eyJ" + some(alnum, 20, 80), some(alnum + "-_", 30, 50)]), True
    if kind == 4:
        return some(alnum, 20, 44), True
    if kind == 5:
        return f"{syllables()}://{syllables()}:{some(alnum + '!$*-_', 8, 20)}@{syllables()}.{syllables()}/{syllables()}", True
    if kind == 6:
        return some(alnum + signs, 8, 20), False
    if kind == 7:
        return some(string.ascii_letters + signs, 8, 16), False
    if kind == 8:
        letters, size = pick.choice([string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits, "0123456789abcdef"]), pick.randint(4, 6)
        return " ".join(some(letters, size, size) for _ in range(pick.randint(3, 6))), False
    if kind == 9:
        key, size = coded(60, 180), pick.choice([32, 48, 64])
        return " ".join(key[i : i + size] for i in range(0, len(key), size)), True
    return syllables().title() + pick.choice(signs) + pick.choice([syllables(), syllables().title(), some(string.digits, 1, 4)]) + pick.choice(["", *signs]), False


def harmless_word(pick: random.Random) -> str:
    """An invented word with digits or signs that is no secret."""
    number = lambda digits: str(pick.randrange(10 ** (digits - 1), 10**digits))
    name = lambda: "".join(pick.choice("bcdfghklmnprstvw") + pick.choice("aeiou") for _ in range(pick.randint(2, 4)))
    return pick.choice([
        lambda: f"https://{name()}.{name()[:3]}/{name()}/{number(5)}?{name()}={number(2)}", lambda: f"{name()}.{name()}{number(2)}@{name()}.org",
        lambda: f"+{number(2)}-{number(3)}-{number(7)}", lambda: f"20{number(2)}-0{number(1)}-{number(2)}", lambda: f"{number(2)}:{number(2)}",
        lambda: f"{name()}{number(6)}", lambda: f"/{name()}/{name()}/{name()}.{name()[:3]}", lambda: f"v{number(1)}.{number(2)}.{number(1)}",
        lambda: name() + name().title() + name().title(), lambda: f"{name()}_{name()}_{name()}", lambda: f"{name()}-{name()}", lambda: number(pick.randint(1, 16)),
        lambda: f"{name()}!", lambda: f"{name().upper()}", lambda: f"#{name()}", lambda: f"{name()}={number(3)}", lambda: f"{name()}/{name()}", lambda: f"({name()}).",
        lambda: f"{number(3)}.{number(2)}.{number(3)}.{number(2)}", lambda: f"${number(3)}.{number(2)}", lambda: f"{number(2)}%", lambda: f"{name()}&{name()}", lambda: f"{name()}:",
    ])()


def place_secrets(passages: list[list[str]], seed: int = 1) -> list[tuple[list[str], list[int]]]:
    """Each passage with an invented secret, a harmless word or neither, and the tags of its words."""
    pick, out = random.Random(seed), []
    cues = sorted(CUES)
    for passage in passages:
        at, kind = pick.randint(0, len(passage)), pick.random()
        name = pick.choice(["", "", "db_", "my-"]) + pick.choice(cues)
        name = pick.choice([name, name.upper(), name.title()])
        if kind < 0.5:
            value, telling = made_up_secret(pick)
            quote = pick.choice(["", "", '"', "'"])
            value = quote + value + quote + pick.choice(["", "", "", ",", "."])
            forms = [[name, value], [name + ":", value], [name, "=", value], [name, ":", value], [name, "is", value], [f"{name}={value}"], [f"{name}:{value}"]]
            placed = [value] if telling and pick.random() < 0.5 else pick.choice(forms)
            placed, more = " ".join(placed).split(" "), value.count(" ")
            tags = [OUTSIDE] * (len(placed) - 1 - more) + [BEGIN] + [INSIDE] * more
        else:
            placed = [] if kind > 0.9 else [harmless_word(pick)] if kind < 0.75 else [name + pick.choice(["", "", ":"])]
            tags = [OUTSIDE] * len(placed)
        out.append((passage[:at] + placed + passage[at:], [OUTSIDE] * at + tags + [OUTSIDE] * (len(passage) - at)))
    return out


def sure_words(passage: str) -> list[str]:
    """The words of ``passage`` that are no secrets: without pattern matches, telling names and what may be unlabelled secrets."""
    for start, _, end, _ in reversed(pattern_spans(passage)):
        passage = passage[:start] + " " + passage[end:]
    found = WORD.findall(passage)
    after_cue = [False, *(cue(w).startswith("cue") for w in found)]
    return [
        w for w, named in zip(found, after_cue)
        if not named and not cue(w) and (ADDRESS.fullmatch(w.strip(EDGE + ".")) or not UNSURE.fullmatch(w.strip(EDGE + ".:?!")))
    ]


def file_traits(columns: list[str]) -> Column:
    """What ``columns`` say about the file of a text, as an array of traits."""
    return F.array(*[F.concat(F.lit(f"{c} "), F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))) for c in columns]).cast("array<string>")


def train_tagger(texts: DataFrame, passages: int = PASSAGES) -> Tagger:
    """A tagger fitted on about ``passages`` short passages of the first column of ``texts``.

    Further columns describe the file of a text, such as its source.
    Passages are picked by hashes, so a table always gives the same tagger. Of very long
    words a passage keeps 2,000 characters in all.
    """
    text = F.col(f"`{texts.columns[0]}`")
    n = max(1, texts.count())
    signs = [F.length(text) - F.length(F.translate(text, s, "")) for s in (CODE_SIGNS, "\n")]
    picked = texts.where(text.isNotNull() & (F.pmod(F.xxhash64(text), F.lit(max(1, n // passages))) == 0))
    each = F.sequence(F.lit(1), F.lit(min(50, -(-passages // n))))
    whole = F.struct(F.length(text), *signs).alias("whole")
    about = file_traits(texts.columns[1:]).alias("about")
    split = picked.select(words(text).alias("words"), F.xxhash64(text).alias("key"), whole, about).select("words", "key", "whole", "about", F.explode(each).alias("i"))
    start = 1 + F.pmod(F.xxhash64("key", "i"), F.greatest(F.size("words") - PLACES, F.lit(1))).cast("int")
    cut = split.select(F.array_join(F.slice("words", start, F.lit(PLACES)), " ").alias("passage"), "key", "i", "whole", "about")
    rows = cut.orderBy(F.xxhash64("key", "i"), "passage", "about").limit(passages).collect()
    clean = [sure_words(r["passage"][:2000]) for r in rows]
    traits = [(*text_traits(*r["whole"]), *r["about"]) for r in rows] + [()] * (500 - len(clean))
    clean += [[]] * (500 - len(clean))
    placed = [(*p, t) for p, t in zip(place_secrets(clean), traits)]
    return Tagger(Letters([w for p in clean for w in p])).fit(placed)


def find_secrets(text: str, tagger: Tagger, about: tuple[str, ...] = ()) -> list[Span]:
    """Pattern matches and the tagger's further spans, in order."""
    found = pattern_spans(text)
    more = [(a, 3, b, a) for a, b in tagger.spans(text, about) if not any(s[0] < b and a < s[2] for s in found)]
    return sorted(found + more)


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with every secret value replaced by ``[SECRET]``."""
    out, at = [], 0
    for value, end in sorted((s[3], s[2]) for s in spans):
        if value >= at:
            out += [text[at:value], "[SECRET]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, text_col: str = "text", redact: bool = False, tagger: Tagger | None = None, file_cols: Sequence[str] = ()) -> DataFrame:
    """``docs`` with ``secrets``, an array of (kind, start, end) in code points, end exclusive.

    The text column is dropped, or kept with its secret values replaced by
    ``[SECRET]`` when ``redact`` is true. Spans are in order of start, then kind:
    ``assign``, ``access``, ``hex``, ``learned``. Without a ``tagger`` one is trained
    on ``docs`` first (see ``train_tagger``). ``file_cols`` names columns that tell the tagger
    what file a text comes from, such as its source; they stay in the result.

    A null text has no secrets and stays null. Repeated rows give the same spans. A
    column named ``secrets`` is replaced. An empty table gives an empty result.
    """
    model = tagger or train_tagger(docs.select(*[F.col(f"`{c}`") for c in (text_col, *file_cols)]))
    rest = [c for c in docs.columns if c != text_col and c.lower() != "secrets"]
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            about = batch.column("about").to_pylist()
            found = [find_secrets(t, model, a) if t else [] for t, a in zip(texts, about)]
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b, _ in f] for f in found]
            columns = [batch.column("row"), pa.array(spans, pa.list_(span))]
            if redact:
                columns.append(pa.array([redacted(t, f) if f else t for t, f in zip(texts, found)], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["row", "secrets", "text"][: len(columns)])

    rows = docs.select(F.struct(F.lit(0), *[F.col(f"`{c}`") for c in rest]).alias("row"), F.col(f"`{text_col}`").alias("text"), file_traits(list(file_cols)).alias("about"))
    row_type = rows.schema["row"].dataType.simpleString()
    schema = f"row {row_type}, secrets array<struct<kind:string,start:int,end:int>>" + ", text string" * redact
    result = rows.mapInArrow(scan, schema)
    text = {text_col: F.col("text").alias(text_col)} if redact else {}
    carried = [text.get(c, F.col(f"row.`{c}`")) for c in docs.columns if c in rest or c in text]
    return result.select(*carried, "secrets")


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, spans and a digest of the pattern matches for every text of ``documents``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    found = scan_secrets(docs, file_cols=["source", "lang"])
    spans = F.col("secrets")
    written = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[number(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(written(F.filter(spans, lambda x: x["kind"] != "learned")), 256).alias("base_sha256"),
        written(spans).alias("spans"),
    )
