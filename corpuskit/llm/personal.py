"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Fixed patterns find the usual spellings. A character-level tagger, trained on labelled spans in
contexts from the corpus, proposes other ones: ``name [at] host [dot] com``, numbers without a
country code, dots where the patterns want blanks. A proposal counts if its plain spelling holds up
to the same checks (digits, check sum, parts up to 255). The patterns' finds always stay.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tagger import Tagger
from .textarrays import text_slices

KINDS = ("email", "ip", "card", "phone")
SAMPLE_TEXTS, SAMPLE_CHARS = 400, 2000
EXAMPLES, STEPS = 4000, 400
# Windows overlap by their margins; a character gets its tag where it stands in the core.
CORE, MARGIN = 64, 32
WINDOW = CORE + 2 * MARGIN
CHUNK = 1024
_PAD, _LETTER, SYMBOLS = 0, 1, 129
Span = tuple[int, int]

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_OR_AT = re.compile("[0-9@]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Matches around each at sign; the name before it is read backwards, so long runs cost no rescans."""
    end, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > end and text[begin - 1] in _LOCAL:
            begin -= 1
        match = _DOMAIN.match(text, at + 1) if begin < at else None
        if match:
            end = match.end()
            yield begin, end
        at = text.find("@", max(at + 1, end))


def _matches(pattern: re.Pattern, valid: Callable[[str], bool]) -> Callable[[str], Iterator[Span]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if valid(m.group()))


_FINDERS = {"email": _emails, "ip": _matches(_IP, _is_ip), "card": _matches(_CARD, _is_card), "phone": _matches(_PHONE, _is_phone)}


def pattern_spans(text: str) -> dict[str, list[Span]]:
    """Start and end of what the fixed patterns find, from left to right for each kind."""
    return {kind: list(find(text)) for kind, find in _FINDERS.items()}


_PLAIN = [(re.compile(r"\s*[\[({]\s*(?:at|@)\s*[\])}]\s*", re.I), "@"), (re.compile(r"\s*[\[({]\s*(?:dot|\.)\s*[\])}]\s*", re.I), "."),
          (re.compile(r"\s*@\s*"), "@")]


def holds_up(kind: str, text: str) -> bool:
    """Whether a proposed span, spelled plainly, is what the tagger takes it for."""
    plain = unicodedata.normalize("NFKC", text)
    for pattern, mark in _PLAIN[: 3 if kind == "email" else 2]:
        plain = pattern.sub(mark, plain)
    if kind == "email":
        return [(0, len(plain))] == list(_emails(plain))
    if kind == "ip":
        return bool(_IP.fullmatch(plain)) and _is_ip(plain)
    if kind == "card":
        return bool(re.fullmatch(r"[0-9]+(?:[ ./-][0-9]+)*", plain)) and _is_card(plain)
    groups = re.findall(r"[0-9]+", plain)
    return bool(re.fullmatch(r"\+?[ ().0-9/-]+", plain)) and 2 <= len(groups) <= 6 and max(map(len, groups)) <= 8 and _is_phone(plain)


# --- Labelled examples ---


def _number(rng: np.random.Generator, size: int) -> str:
    return "".join(map(str, rng.integers(0, 10, size)))


def _pick(rng: np.random.Generator, *options: str) -> str:
    return options[rng.integers(len(options))]


def _word(rng: np.random.Generator) -> str:
    return "".join(rng.choice(list(string.ascii_lowercase), rng.integers(2, 9)))


def _made_email(rng: np.random.Generator) -> str:
    name = _pick(rng, _word(rng), f"{_word(rng)}.{_word(rng)}", f"{_word(rng)}{_number(rng, 2)}")
    at = _pick(rng, "@", " [at] ", "(at)", " (at) ", "[at]", " @ ", "＠")
    dot = _pick(rng, " [dot] ", "(dot)", "[.]", ".") if "at" in at else "."
    return name + at + dot.join([_word(rng), _pick(rng, "com", "org", "net", "example", "de")])


def _made_ip(rng: np.random.Generator) -> str:
    return _pick(rng, ".", "[.]", "(.)", " [.] ").join(map(str, rng.integers(0, 256, 4)))


def _made_card(rng: np.random.Generator) -> str:
    body = _number(rng, 15)
    digits = next(body + d for d in string.digits if passes_luhn(body + d))
    return _pick(rng, "", " ", "-", ".", "/").join(digits[k : k + 4] for k in range(0, 16, 4))


def _made_phone(rng: np.random.Generator) -> str:
    a, b, c = _number(rng, 3), _number(rng, 3), _number(rng, 4)
    return _pick(rng, f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"+{a[:2]} {b} {c}", f"00{a[:2]} {b} {c}", f"0{a}/{b}{c}", f"0{a} {b} {c}", f"+1 ({a}) {b}-{c}")


def _made_other(rng: np.random.Generator) -> str:
    """Numbers and signs that are no personal data."""
    n = _number
    return _pick(rng, f"{rng.integers(1900, 2100)}-{n(rng, 2)}-{n(rng, 2)}", f"{n(rng, 2)}.{n(rng, 2)}.{n(rng, 4)}", f"{n(rng, 2)}:{n(rng, 2)}:{n(rng, 2)}",
                 f"{n(rng, 1)},{n(rng, 3)},{n(rng, 3)}.{n(rng, 2)}", f"#{n(rng, 9)}", n(rng, int(rng.integers(1, 13))), f"v{n(rng, 1)}.{n(rng, 2)}.{n(rng, 1)}",
                 f'"{rng.bytes(int(rng.integers(8, 21))).hex()}"', f"978-{n(rng, 1)}-{n(rng, 4)}-{n(rng, 4)}-{n(rng, 1)}", f"@{_word(rng)}", f"(see {n(rng, 2)})",
                 f"{n(rng, 2)}-{n(rng, 2)}", f"{_word(rng)}.{_word(rng)}.com/{n(rng, 4)}", f"[{n(rng, 1)}]", f"({_word(rng)} {_word(rng)})", f"{n(rng, 1)}.{n(rng, 7)}")


_MADE = {"email": _made_email, "ip": _made_ip, "card": _made_card, "phone": _made_phone}


def labelled_examples(texts: list[str], count: int, seed: int = 7) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Pieces of the texts with data of each kind put in, and the (kind, start, end) of all of it.

    A third get something harmless instead. What the texts hold already is labelled by the patterns.
    """
    rng, out, texts = np.random.default_rng(seed), [], [t for t in texts if t] or [" "]
    for number in range(count):
        text = texts[rng.integers(len(texts))]
        at = int(rng.integers(0, max(1, len(text) - WINDOW)))
        piece = text[at : at + WINDOW]
        cut = int(rng.integers(0, min(len(piece), WINDOW - 50) + 1))
        kind = KINDS[number % 6] if number % 6 < len(KINDS) else None
        made = (_MADE[kind] if kind else _made_other)(rng)
        left, right = piece[:cut] + _pick(rng, " ", " ", ": ", "\n"), _pick(rng, " ", " ", ", ", ". ", "\n") + piece[cut:]
        spans = [(kind, len(left), len(left) + len(made))] if kind else []
        for text_, shift in ((left, 0), (right, len(left) + len(made))):
            spans += [(k, a + shift, b + shift) for k, found in pattern_spans(text_).items() for a, b in found]
        out.append(((left + made + right)[:WINDOW], spans))
    return out


def symbols(texts: list[str]) -> np.ndarray:
    """The tagger's symbol of every character: ASCII as it is, also for full-width forms; else "letter"."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    wide = (points >= 0xFF01) & (points <= 0xFF5E)
    points = np.where(wide, points - 0xFEE0, points)
    return np.where((points < 128) & (points > 0), points, _LETTER).astype(np.uint8)


def train_tagger(texts: list[str], examples: int = EXAMPLES, steps: int = STEPS, seed: int = 7) -> Tagger:
    """A tagger trained on labelled examples in the contexts of ``texts``."""
    made = labelled_examples(texts, examples, seed)
    codes, tags = np.full((WINDOW, examples), _PAD, np.uint8), np.zeros((WINDOW, examples), np.int64)
    for k, (text, spans) in enumerate(made):
        codes[: len(text), k] = symbols([text])
        for kind, begin, end in spans:
            tags[begin:end, k] = KINDS.index(kind) + 1
    tagger = Tagger(SYMBOLS, len(KINDS) + 1, seed=seed)
    tagger.fit(codes, tags, steps)
    return tagger


def learn_tagger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> Tagger:
    """Train on contexts from about ``SAMPLE_TEXTS`` documents, the first ``SAMPLE_CHARS`` characters of each.

    The sample is the same for the same table; without any text the contexts are blank.
    """
    step = max(1, docs.count() // SAMPLE_TEXTS)
    sample = docs.where((F.length(text) > 0) & (F.pmod(F.xxhash64(key, text), F.lit(step)) == 0))
    return train_tagger(sorted(r[0] for r in sample.select(F.substring(text, 1, SAMPLE_CHARS)).limit(2 * SAMPLE_TEXTS).collect()))


# --- Search ---

_SIGNS = np.zeros(SYMBOLS, bool)
_SIGNS[[ord(c) for c in string.digits + "@[({"]] = True


def proposals(tagger: Tagger, texts: list[str]) -> dict[int, list[tuple[str, int, int]]]:
    """What the tagger marks in each text, by the text's place in the list.

    Personal data has a digit, an at sign or a bracket. Windows without any of them mark nothing, so they
    needn't be read.
    """
    codes, sizes = symbols(texts), np.array([len(t) for t in texts], np.int64)
    offsets = np.append(0, np.cumsum(sizes))
    cores = -(-sizes // CORE)
    owner = np.repeat(np.arange(len(texts)), cores)
    begins = offsets[owner] + CORE * (np.arange(cores.sum()) - np.repeat(np.cumsum(cores) - cores, cores))
    signs = np.append(0, np.cumsum(_SIGNS[codes]))
    low, high = np.maximum(begins - MARGIN, offsets[owner]), np.minimum(begins + CORE + MARGIN, offsets[owner + 1])
    read = np.flatnonzero(signs[high] > signs[low])
    places, kinds = [], []
    for at in range(0, len(read), CHUNK):
        own = read[at : at + CHUNK]
        spots = begins[own] - MARGIN + np.arange(WINDOW)[:, None]
        inside = (spots >= low[own]) & (spots < high[own])
        window = np.where(inside, codes[np.clip(spots, 0, len(codes) - 1)], _PAD)
        core = slice(MARGIN, MARGIN + CORE)
        marked = (tagger.decode(window)[core] * inside[core]).T
        rows, steps = np.nonzero(marked)
        places.append(begins[own[rows]] + steps)
        kinds.append(marked[rows, steps])
    found: dict[int, list[tuple[str, int, int]]] = {}
    if places and sum(map(len, places)):
        place, kind = np.concatenate(places), np.concatenate(kinds)
        text = np.searchsorted(offsets, place, "right") - 1
        first = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(kind) != 0) | (np.diff(text) != 0)))
        last = np.append(first[1:], len(place)) - 1
        for a, b in zip(first.tolist(), last.tolist(), strict=True):
            row = int(text[a])
            found.setdefault(row, []).append((KINDS[kind[a] - 1], int(place[a] - offsets[row]), int(place[b] - offsets[row]) + 1))
    return found


def _snap(text: str, begin: int, end: int) -> Span:
    """The span widened to whole words and without blanks and closing punctuation at its ends."""
    while begin and text[begin - 1].isalnum() and text[begin].isalnum():
        begin -= 1
    while end < len(text) and text[end].isalnum() and text[end - 1].isalnum():
        end += 1
    while end > begin and (text[end - 1].isspace() or text[end - 1] in ".,;:!?'\""):
        end -= 1
    while begin < end and (text[begin].isspace() or text[begin] in ".,;:!?'\""):
        begin += 1
    return begin, end


def personal_spans(text: str, proposed: list[tuple[str, int, int]]) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, added) of all personal data, by kind and start; ``added`` ones come from the tagger."""
    base = pattern_spans(text)
    spans = [(kind, a, b, False) for kind in KINDS for a, b in base[kind]]
    for kind, begin, end in proposed:
        begin, end = _snap(text, begin, end)
        if all(end <= a or begin >= b for _, a, b, _ in spans) and holds_up(kind, text[begin:end]):
            spans.append((kind, begin, end, True))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:]))


def find_personal_data(docs: DataFrame, tagger: Tagger, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans`` of every document: kind, start, end (exclusive, in characters) and ``added``.

    Null and empty texts have no spans. Repeated rows stay repeated; an empty table gives an empty
    result. Other columns are ignored and not returned.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, spans array<struct<kind: string, start: int, end: int, added: boolean>>"
    entry = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("added", pa.bool_())])

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = [t or "" for t in part.column("text").to_pylist()]
                proposed = proposals(tagger, texts)
                rows = [[dict(zip(("kind", "start", "end", "added"), s, strict=True)) for s in personal_spans(t, proposed.get(k, []))]
                        if k in proposed or _DIGIT_OR_AT.search(t) else [] for k, t in enumerate(texts)]
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(rows, pa.list_(entry))], ["key", "spans"])

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(tasks, schema).withColumnRenamed("key", key)
