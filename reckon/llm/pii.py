"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what is written the usual way. A linear-chain conditional
random field over the shapes of words adds what they miss, such as phone
numbers without a country code. It is trained here on the small labelled table
EXAMPLES and decoded with the Viterbi algorithm, many runs of words at once.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reckon.llm.blocks import text_slices

KINDS = ("email", "ip", "card", "phone")

# Invented sentences; what stands in <kind>...</> is personal data of that kind.
EXAMPLES = """
call me at <phone>(212) 555-0142</> after lunch
her number is <phone>555-0187</> at home
phone <phone>212-555-0119</> or write
fax: <phone>(646) 555-0100</>
tel. <phone>0171 5550143</> between 9 and 5
ring <phone>(415) 555 0126</> before 10
mobile <phone>415.555.0133</> only
reach us on <phone>800-555-0199</>
the office, <phone>(303) 555-0170,</> is open
contact <phone>555-0102</> for 3 tickets
mail <email>jo.doe@localhost</> for help
write to <email>sales@intranet</> today
sent by <email>root@server1</> at 12
paid with card <card>4000-0012-3456-7899</> in may
card number <card>4000001234567899</> was refused
visa <card>4000 0012 3456 7899</> expires 04/29
charge <card>5100000012345678</> please
the account <card>5100 0000 1234 5678</> was billed
amex <card>3700 000000 12345</> on file
<phone>212-555-0119</> <phone>646-555-0100</> <phone>303-555-0170</>
<phone>(212) 555-0142</> <phone>(415) 555-0126</> <phone>(646) 555-0100</>
<phone>555-0187</> <phone>555-0102</> <phone>555-0133</>
<phone>0171 5550143</> <phone>0171 5550126</>
<phone>415.555.0133</> <phone>(303) 555 0170</> <phone>(303) 555 0171</>
<card>4000 0012 3456 7899</> <card>5100 0000 1234 5678</>
<card>4000-0012-3456-7899</> <card>4000001234567899</> <card>5100000012345678</>
<email>root@server1</> <email>sales@intranet</> <email>jo.doe@localhost</>
<ip>10.0.0.7:8080</> <ip>192.0.2.14/24</> <ip>198.51.100.23:443</>
login from <ip>10.0.0.7:8080</> failed
host <ip>192.0.2.14/24</> is down
ping <ip>198.51.100.23:443</> twice
in 1998 there were 120 people
version 2.0 of the license, version 3.
released under 4.0 and 2.0.
the price rose from 12.50 to 13.75 in 2021
on 2021-03-14 at 10:30 we met
see pages 12-15 and 230
about 1,200,000 users and 35% more
token = "531d33d281ee7945b4ffb358"
password=e3b3ed3cc854 was reset
key 0641917ea4e9feb9cda83477b57ac265 expired
order 20210314 has 16 items
chapter 7, section 7.2.1
model x200 with 64gb of memory
the years 1914-1918 and 1939-1945
id 100234 and id 100235 match
rows 1 2 3 4 5 6 7
a score of 3-2 after 90 minutes
@someone wrote 2 posts
room 101 on floor 3
isbn 978-3-16-148410-0 is out of print
sum 4284896609 over 12 months
""".strip().split("\n")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
TOKEN = re.compile(r"\S+")
RUNS = re.compile(r"[0-9]+|[^\W\d_]+")
MARKED = re.compile(r"<(\w+)>(.*?)</>|(\S+)")

Span = tuple[int, int, int, bool]
SPANS = "array<struct<start: long, end: long, kind: string, by_pattern: boolean>>"


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, in time proportional to the text."""
    end = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            end = at = found.end()
        else:
            at += 1


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind, True) of what the fixed patterns find, in order."""
    found = [(a, b, 0, True) for a, b in emails(text)]
    if DIGIT.search(text):
        digits = lambda m: DIGIT.findall(m[0])
        small = lambda part: len(part.lstrip("0")) < 4 and int(part[-3:]) < 256
        found += [(*m.span(), 1, True) for m in IP.finditer(text) if all(map(small, m[0].split(".")))]
        found += [(*m.span(), 2, True) for m in CARD.finditer(text) if 14 <= len(d := digits(m)) <= 19 and passes_luhn("".join(d))]
        found += [(*m.span(), 3, True) for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def plausible(text: str, kind: int) -> bool:
    """Whether the numbers of a span can be what its kind says."""
    digits = "".join(DIGIT.findall(text))
    if kind == 1:
        return all(int(part) < 256 for part in re.findall("[0-9]{1,9}", text)[:4])
    if kind == 2:
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == 0 or 7 <= len(digits) <= 15


def shape(word: str) -> str:
    """Runs of digits as their length, runs of letters as 'a', the rest as it is."""
    return RUNS.sub(lambda m: str(len(m[0])) if m[0][0].isdigit() else "a", word.strip(",;:!?\"'"))


def features(words: list[str], i: int) -> list[str]:
    """What the field sees of a word: its shape, and the words beside it."""
    before = words[i - 1].lower().strip(".:,") if i else ""
    after = words[i + 1] if i + 1 < len(words) else ""
    own = shape(words[i])
    digits = min(20, sum(c.isdigit() for c in words[i]))
    return [
        f"shape {own}", f"digits {digits}", f"marks {re.sub('[a0-9]', '', own)}", f"before {before if before.isalpha() else shape(before)}",
        f"after {shape(after) if DIGIT.search(after) else ''}", "any",
    ]


def may_be_personal(word: str) -> bool:
    """Words without a digit or @ are never personal data of these kinds."""
    return "@" in word or DIGIT.search(word) is not None


@dataclass
class ShapeField:
    """Weights of the conditional random field.

    Label 0 is 'none of the kinds'. Each kind has two more: an odd label for
    the first word of an item, and the next even one for its later words.
    """

    known: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray

    def scores(self, words: list[str], start: int, end: int) -> np.ndarray:
        ids = [[self.known.get(f, 0) for f in features(words, i)] for i in range(start, end)]
        return self.emission[np.array(ids)].sum(axis=1)

    def decode(self, runs: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of each run of word scores; runs of like length go together."""
        labels: list[np.ndarray] = [np.empty(0, int)] * len(runs)
        by_size: dict[int, list[int]] = {}
        for i, run in enumerate(runs):
            by_size.setdefault(len(run).bit_length(), []).append(i)
        for chosen in by_size.values():
            sizes = np.array([len(runs[i]) for i in chosen])
            padded = np.zeros((sizes.max(), len(chosen), len(self.transition)))
            padded[:, :, 1:] = -1e9  # after its end, a run goes on with label 0
            for row, i in enumerate(chosen):
                padded[: len(runs[i]), row] = runs[i]
            best = self.transition[0] + padded[0]
            steps = []
            for scores in padded[1:]:
                ways = best[:, :, None] + self.transition
                steps.append(ways.argmax(axis=1))
                best = ways.max(axis=1) + scores
            last = (best + np.where(sizes == len(padded), 1, 0)[:, None] * self.transition[:, 0]).argmax(axis=1)
            path = [last]
            for step in reversed(steps):
                path.append(step[np.arange(len(chosen)), path[-1]])
            found = np.stack(path[::-1])
            for row, i in enumerate(chosen):
                labels[i] = found[: sizes[row], row]
        return labels


def labelled_words(example: str) -> tuple[list[str], list[int]]:
    """Words and labels of a sentence with marked personal data."""
    words: list[str] = []
    labels: list[int] = []
    for kind, inside, plain in MARKED.findall(example):
        new = inside.split() if kind else [plain]
        words += new
        first = 2 * KINDS.index(kind) + 1 if kind else 0
        labels += [first] + [first + 1] * (len(new) - 1)
    return words, labels


@lru_cache(maxsize=1)
def trained_field(rounds: int = 150, rate: float = 0.1, penalty: float = 0.02) -> ShapeField:
    """The field fitted to EXAMPLES by gradient ascent on the likelihood."""
    table = [labelled_words(e) for e in EXAMPLES]
    size = max(len(words) for words, _ in table)
    known: dict[str, int] = {"": 0}
    count = 2 * len(KINDS) + 1
    ids = np.zeros((len(table), size, 6), int)
    truth = np.zeros((len(table), size), int)
    allowed = np.full((len(table), size, count), -1e9)
    allowed[:, :, 0] = 0
    for row, (words, labels) in enumerate(table):
        truth[row, : len(labels)] = labels
        for i, word in enumerate(words):
            if may_be_personal(word):
                allowed[row, i] = 0
                ids[row, i] = [known.setdefault(f, len(known)) for f in features(words, i)]
    emission, transition = np.zeros((len(known), count)), np.zeros((count, count))
    moments = [np.zeros_like(emission), np.zeros_like(transition)]
    seen = np.eye(count)[truth]
    pairs = np.einsum("bti,btj->ij", seen[:, :-1], seen[:, 1:])
    for _ in range(rounds):
        scores = emission[ids].sum(axis=2) + allowed
        ahead, behind = [scores[:, 0]], [np.zeros((len(table), count))]
        for t in range(1, size):
            ahead.append(scores[:, t] + np.logaddexp.reduce(ahead[-1][:, :, None] + transition, axis=1))
            behind.append(np.logaddexp.reduce(transition + (scores[:, -t] + behind[-1])[:, None, :], axis=2))
        forward, backward = np.stack(ahead, axis=1), np.stack(behind[::-1], axis=1)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        expected = np.exp(forward + backward - total)
        both = np.exp(
            forward[:, :-1, :, None] + transition + (scores + backward)[:, 1:, None, :] - total[..., None]
        ).sum(axis=(0, 1))
        up = np.zeros_like(emission)
        np.add.at(up, ids, (seen - expected)[:, :, None, :])
        up[0] = 0
        for weight, gradient, squares in ((emission, up, moments[0]), (transition, pairs - both, moments[1])):
            gradient = gradient - penalty * weight
            squares += gradient**2
            weight += rate * gradient / (np.sqrt(squares) + 1e-6)
    return ShapeField(known, emission, transition)


def find_spans(texts: list[str], field: ShapeField) -> list[list[Span]]:
    """(start, end, kind, by pattern) of all personal data in each text.

    Positions count code points and the end is exclusive. Only runs of words
    that may be personal are decoded: all others have label 0, so the best
    labels of a run do not depend on the rest of the text.
    """
    found = [pattern_spans(t) for t in texts]
    fixed = [(spans[:], [s[0] for s in spans], list(accumulate((s[1] for s in spans), max))) for spans in found]
    places, runs = [], []
    for number, text in enumerate(texts):
        tokens = list(TOKEN.finditer(text))
        words = [t[0] for t in tokens]
        at = 0
        while at < len(words):
            end = at
            while end < len(words) and may_be_personal(words[end]):
                end += 1
            if end > at:
                places.append((number, tokens[at:end]))
                runs.append(field.scores(words, at, end))
            at = end + 1
    for (number, tokens), labels in zip(places, field.decode(runs)):
        spans, starts, ends = fixed[number]
        near = spans[bisect_right(ends, tokens[0].start()) : bisect_left(starts, tokens[-1].end())]
        taken = [(s[0], s[1]) for s in near if s[1] > tokens[0].start()]
        begins = (labels[1:] % 2 == 1) | ((labels[1:] + 1) // 2 != (labels[:-1] + 1) // 2)
        cuts = [0, *(np.flatnonzero(begins) + 1).tolist(), len(labels)]
        for a, b in zip(cuts, cuts[1:]):
            start, end = tokens[a].start(), tokens[b - 1].end()
            inside = texts[number][start:end]
            start += len(inside) - len(inside.lstrip(".,;:!?\"'<>[]"))
            end -= len(inside) - len(inside.rstrip(".,;:!?\"'<>[]"))
            kind = (int(labels[a]) + 1) // 2 - 1
            if kind < 0 or start >= end or any(start < y and x < end for x, y in taken):
                continue
            if plausible(texts[number][start:end], kind):
                found[number].append((start, end, kind, False))
    return [sorted(spans, key=lambda s: (s[0], s[2])) for spans in found]


def personal_spans(text: Column) -> Column:
    """array<struct<start, end, kind, by_pattern>> of a text column; [] for NULL.

    Spans lie in order of start, then of kind as KINDS lists them. Those of
    the fixed patterns may overlap; what the field adds overlaps none of them.
    """
    field = trained_field()
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("by_pattern", pa.bool_())])

    @F.arrow_udf(SPANS)
    def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows: list[list[dict]] = []
            for part in text_slices(batch):
                likely = pc.match_substring_regex(part, "[0-9@]").to_pylist()
                spans = iter(find_spans(part.filter(pa.array(likely)).to_pylist(), field))
                rows += [
                    [{"start": a, "end": b, "kind": KINDS[k], "by_pattern": p} for a, b, k, p in next(spans)] if has else []
                    for has in likely
                ]
            yield pa.array(rows, pa.list_(kind))

    return found(text)


def masked_text(text: str, spans: list[dict]) -> str:
    """The text with each span replaced by its kind, in one pass."""
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], f"<{span['kind']}>"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets.

    Where spans overlap, the first one's kind stands for all they cover. A
    NULL text stays NULL.
    """
    @F.arrow_udf("string")
    def replaced(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found, parts = iter(spans), []
        for part in text_slices(texts):
            parts.append(pa.array([masked_text(t, next(found).as_py()) for t in part.to_pylist()], pa.string()))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    some = F.size(spans) > 0
    whole = replaced(F.when(some, F.coalesce(text, F.lit(""))).otherwise(""), F.coalesce(spans, F.array().cast(SPANS)))
    return F.when(some, whole).otherwise(text)
