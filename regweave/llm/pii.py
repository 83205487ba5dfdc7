"""Personal data: strict patterns, and looser candidates that boosted trees accept or reject.

The strict patterns find well-formed e-mail addresses, IP addresses, card and phone numbers; what they
find is always kept. High-recall patterns then propose spans written in other ways (``name [at] host``,
``0049 ...``, ``4111.1111...``) and values of passwords, keys and tokens, which have no strict pattern. Spans may
overlap. Trees score each by its format and its surroundings, and for each kind a calibrated threshold decides. They are
trained on the corpus's own strict finds, rewritten in looser forms (to be found) and in broken ones (to be left alone),
and on finds and secrets made up for training.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b64encode
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.llm.boosting import BoostedTrees
from regweave.llm.classify import fit_dense, sigmoid
from regweave.session import stored

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "secret")
Span = tuple[int, int, int]  # kind, start, end (exclusive), in characters

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(int(c) for c in digits[-1::-2]) + sum(sum(divmod(2 * int(c), 10)) for c in digits[-2::-2])
    return total % 10 == 0


def _small_parts(address: str) -> bool:
    return all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in address.split("."))


def strict_spans(text: str) -> list[Span]:
    """Well-formed personal data, leftmost and non-overlapping for each kind, in order of kind and start."""
    found: list[Span] = []
    at = text.find("@")
    after = 0
    while at >= 0:
        before = text[after:at]
        start = after + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
        after = domain.end() if domain else at + 1
        at = text.find("@", after)
    if any(c in text for c in "0123456789"):
        found += [(1, *m.span()) for m in _IP.finditer(text) if _small_parts(m.group())]
        found += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m.group())) <= 19 and luhn(d)]
        if "+" in text:
            found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return found


_LOOSE = {
    0: re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,63}"
                  r"(?:(?:\.| ?[\[(] ?dot ?[\])] ?)[A-Za-z0-9-]{1,63}){0,8}", re.IGNORECASE),
    1: re.compile(r"(?<![0-9])[0-9]{1,4}(?: ?[\[(](?:\.|dot)[\])] ?[0-9]{1,4}){3}(?![0-9])"),
    2: re.compile(r"(?<![0-9A-Za-z])[0-9](?:[ ./_-]{0,2}[0-9]){12,18}(?![0-9A-Za-z])"),
    3: re.compile(r"(?<![0-9A-Za-z])(?:(?:00[1-9]|\([0-9])[ ()./0-9-]{7,21}[0-9]"
                  r"|(?<![0-9][ ./-])(?=(?:[ ./-]?[0-9]){7,15}(?![ ./-]?[0-9]))[0-9]{1,5}(?:[ ./-][0-9]{2,8}){1,5})(?![0-9A-Za-z])"),
}
# A name for something secret, a sign that gives it a value, and the value.
_SECRET = re.compile(r"(?:passw(?:or)?d|passphrase|secret|token|credential|(?:api|access|private|auth)[ _-]?key)s?[\"']?"
                     r"\s{0,3}(?::=|=>|[:=]|\bis\b)\s{0,3}(?:[\"']|bearer ){0,2}([^\s\"',;<>()]{4,300})", re.IGNORECASE)
_HINT = re.compile(r"mail|contact|phone|tel|call|fax|mobil|card|visa|iban|pay|host|server|addr", re.IGNORECASE)


def loose_spans(text: str) -> list[Span]:
    """Whatever might be personal data in another form; spans of different kinds may overlap."""
    kinds = [0, 1] if re.search(r"at ?[\])]|[\[(](?:\.|dot)[\])]", text, re.IGNORECASE) else []
    kinds += [2, 3] if re.search(r"[0-9]{2}", text) else []
    found = [(kind, *m.span()) for kind in kinds for m in _LOOSE[kind].finditer(text)]
    if "=" in text or ":" in text or " is " in text:
        found += [(4, *m.span(1)) for m in _SECRET.finditer(text)]
    return found


def features(text: str, span: Span) -> list[float]:
    """Describe a candidate's format, and what stands around it."""
    kind, start, end = span
    own = text[start:end]
    digits = _digits(own)
    groups = [len(g) for g in re.findall(r"[0-9]+", own)]
    return [kind, len(own), len(digits), len(groups), max(groups, default=0), min(groups, default=0),
            groups[0] if groups else 0, groups[-1] if groups else 0, own.startswith("("),
            float(bool(digits) and luhn(digits)), len(set(re.findall(r"[^0-9A-Za-z]", own))),
            own.startswith("00"), own.count("(") == own.count(")"), len(re.findall(r"\.|dot", own)),
            max((int(g) for g in re.findall(r"[0-9]{1,9}", own)), default=0) <= 255,
            bool(_HINT.search(text, max(0, start - 30), start)),
            len(re.findall(r"[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]|[^0-9A-Za-z.]", own)), text[start - 1:start] in ("'", '"', "=", ":"),
            text[start - 1:start].isalnum() or text[end:end + 1].isalnum()]


def _rewritten(kind: int, found: str) -> tuple[list[str], list[str]]:
    """Looser ways to write a strict find, and broken ones that look like them."""
    digits = _digits(found)
    if kind == 0:
        name, _, host = found.partition("@")
        return ([f"{name} [at] {host}", f"{name}(at){host.replace('.', '(dot)')}"],
                [f"{name} [at] {host.split('.')[0]}", f"{name} (at) {len(host)}"])
    if kind == 1:
        parts = found.split(".")
        return ["[.]".join(parts), "(dot)".join(parts)], ["[.]".join([*parts[:3], str(int(parts[3][-3:]) + 300)])]
    if kind == 2:
        wrong = digits[:-1] + str((int(digits[-1]) + 1 + len(found) % 8) % 10)
        quads = [".".join(re.findall(r".{1,4}", d)) for d in (digits, wrong)]
        return [quads[0], quads[0].replace(".", "  ")], [quads[1], wrong, quads[1].replace(".", "/")]
    # National numbers lack the country's code; dates, spans of years and large numbers look like them.
    area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
    year, month, day = f"{19 + int(line[0]) % 2}{line[1:3]}", f"{int(line) % 12 + 1:02}", f"{int(office) % 28 + 1:02}"
    return (["00" + found[1:], f"00{digits[:2]} {digits[2:5]} {digits[5:]}", f"({area}) {office}-{line}",
             *[mark.join((area, office, line)) for mark in "-. "]],
            [f"({digits[:4]}/{digits[4:6]}/{digits[6:8]}", f"00{digits[:1]}.{digits[1:3]}.{digits[3:5]}.{digits[5:7]}0",
             f"{year}-{month}-{day}", f"{day}.{month}.{year}", f"{month}/{day}/{year}", f"{year}-{int(year) + 7}", f"{year} {int(year) + 1}",
             f"{int(area) % 9 + 1} {office} {line[:3]}", f"{area} {office} {line[:3]}", f"{line}.{office}"])


@dataclass
class SpanModel:
    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: tuple[float, ...]

    def more_spans(self, text: str, strict: Sequence[Span]) -> list[Span]:
        """Accepted candidates that overlap no strict span and no likelier candidate."""
        taken = _Taken()
        for _, start, end in sorted(strict, key=lambda s: s[1:]):
            taken.add(start, end)
        candidates = [c for c in loose_spans(text) if taken.free(*c[1:])]
        if not candidates:
            return []
        chances = sigmoid(self.slope * self.trees.score(np.array([features(text, c) for c in candidates], float)) + self.intercept)
        out: list[Span] = []
        for chance, span in sorted(zip(chances, candidates, strict=True), key=lambda x: (-x[0], x[1])):
            if chance >= self.thresholds[span[0]] and taken.free(*span[1:]):
                taken.add(*span[1:])
                out.append(span)
        return out


class _Taken:
    """Stretches of a text, in order, that further spans must not overlap."""

    def __init__(self) -> None:
        self.stretches: list[tuple[int, int]] = []

    def free(self, start: int, end: int) -> bool:
        at = bisect_left(self.stretches, (end,))
        return at == 0 or self.stretches[at - 1][1] <= start

    def add(self, start: int, end: int) -> None:
        """Add a free stretch, or one that starts no earlier than the last one."""
        if self.stretches and start < self.stretches[-1][1] and start >= self.stretches[-1][0]:
            self.stretches[-1] = self.stretches[-1][0], max(end, self.stretches[-1][1])
        else:
            insort(self.stretches, (start, end))


def strict_finds(docs: DataFrame, limit: int) -> DataFrame:
    """Draw at most ``limit`` different strict finds of each kind from all texts, the first by hash.

    Returns ``kind``, ``found``, ``before`` and ``after`` (up to 60 characters around it). Each task passes on only its own first
    ``limit`` of each kind.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: list[dict[str, tuple[int, str, str]]] = [{} for _ in STRICT_KINDS]
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                for kind, start, end in strict_spans(text):
                    found, own = text[start:end], first[kind]
                    key = int.from_bytes(hashlib.blake2b(found.encode(), digest_size=7).digest())
                    row = key, text[max(0, start - 60):start], text[end:end + 60]
                    own[found] = min(row, own.get(found, row))
                    if len(own) > 4 * limit:
                        first[kind] = dict(sorted(own.items(), key=lambda x: x[1])[:limit])
        rows = [(kind, found, *row) for kind, own in enumerate(first)
                for found, row in sorted(own.items(), key=lambda x: x[1])[:limit]]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["kind", "found", "hash", "before", "after"])

    finds = stored(docs.select("text").mapInArrow(find, "kind long, found string, hash long, before string, after string"), "finds")
    finds = finds.groupBy("kind", "hash", "found").agg(F.min(F.struct("before", "after")).alias("around"))
    drawn = [finds.filter(F.col("kind") == kind).orderBy("hash", "found").limit(limit) for kind in range(len(STRICT_KINDS))]
    return reduce(DataFrame.unionByName, drawn).select("kind", "found", "around.before", "around.after")


def _made_up_finds(n: int = 200) -> Iterator[tuple[int, str, str, str]]:
    """Strict finds made up for training, as a corpus may hold few of a kind."""
    for i in range(n):
        digest = hashlib.sha512(f"find {i}".encode()).digest()
        digits = str(int.from_bytes(digest))
        words = re.sub("[^a-z]", "", b64encode(digest).decode().lower())
        card = next(d for k in range(10) if luhn(d := f"{i % 4 + 3}{digits[:14]}{k}"))
        before, after = f"{words[:5]} {words[5:9]} ", f" {words[9:14]}"
        finds = f"{words[:4 + i % 5]}.{digits[:2]}@{words[9:16]}.com", ".".join(str(b) for b in digest[:4]), card, f"+{i % 89 + 10} {digits[:3]} {digits[3:10]}"
        yield from ((kind, found, before, after) for kind, found in enumerate(finds))


def _secret_examples(n: int = 400) -> Iterator[tuple[list[float], bool]]:
    """Made-up secrets in several notations, and plain words and numbers in their place."""
    names = ("password", "token", "api_key", "secret", "Passwd", "access key", "auth-key", "credentials")
    forms = ("{} = \"{}\" and", "{}: {}\n", "{}={}", "\"{}\": \"{}\",", "the {} is {} .", "{} := '{}'", "{} => {};")
    for i in range(n):
        digest = hashlib.sha512(str(i).encode())
        base64 = b64encode(digest.digest()).decode().rstrip("=")
        words = re.sub("[^a-z]", "", base64.lower())
        values = ((digest.hexdigest()[:(16, 32, 40, 64)[i % 4]], True), (base64[:12 + i % 40], True), (f"{words[:5 + i % 4].title()}{i % 90 + 10}!", True),
                  (words[:4 + i % 9], False), (words[:3 + i % 9].title() + ".", False), (str(i * i + 1000), False), (f"{words[:4]}-{words[4:9]}", False))
        for k, (value, secret) in enumerate(values):
            text = forms[(i + k) % len(forms)].format(names[(i // 7 + k) % len(names)], value)
            for c in loose_spans(text):
                if c[0] == 4:
                    yield features(text, c), secret


def _examples(kind: int, found: str, before: str, after: str) -> Iterator[tuple[list[float], bool]]:
    """Candidates in a strict find's rewritten forms, and whether each is to be accepted."""
    for label, forms in enumerate(reversed(_rewritten(kind, found))):
        for form in forms:
            changed, at = before + form + after, len(before)
            for c in loose_spans(changed):
                if c[1] < at + len(form) and at < c[2]:
                    yield features(changed, c), label == 1 and c == (kind, at, at + len(form))


def train_spans(docs: DataFrame, limit: int = 1000) -> SpanModel:
    """Train on at most ``limit`` different strict finds of each kind, drawn from all texts, and on made-up ones."""
    finds = [*sorted(map(tuple, strict_finds(docs, limit).collect())), *_made_up_finds()]
    sample = [*(example for find in finds for example in _examples(*find)), *_secret_examples()]
    x, y = np.array([e[0] for e in sample], float), np.array([e[1] for e in sample], float)
    held = np.random.default_rng(len(x)).random(len(x)) < 0.25
    trees = BoostedTrees.fit(x[~held], y[~held])
    scores = trees.score(x[held])
    slope, intercept = fit_dense(scores[:, None], y[held])
    chances = sigmoid(slope * scores + intercept)
    thresholds = []
    for kind in range(len(KINDS)):
        wrong = chances[(x[held][:, 0] == kind) & (y[held] == 0)]
        # Above all but a hundredth of the broken forms, and likelier right than wrong by far.
        thresholds.append(float(max(0.9, np.quantile(wrong, 0.99) + 1e-6 if len(wrong) else 0.9)))
    return SpanModel(trees, float(slope), float(intercept), tuple(thresholds))


def span_list(spans: Sequence[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def redact(text: str, spans: Sequence[Span]) -> str:
    """Put the kind, in angle brackets, in place of each span; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


def find_personal_data(docs: DataFrame, model: SpanModel, redacted: bool = False,
                       keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Find personal data in every whole text.

    ``docs`` has ``text`` and the columns named in ``keep``, which come back in a struct ``kept``; others are ignored.
    Adds ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``base_sha256`` (both of the strict finds only), ``n_spans`` and
    ``spans`` (all, as ``kind:start:end`` in characters) and, if asked for, the ``redacted`` text. Null texts hold
    nothing, and stay null when redacted.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    names = [*(f"n_{kind}" for kind in STRICT_KINDS), "n_spans", "base_sha256", "spans", *(["redacted"] if redacted else [])]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py()
                strict = strict_spans(text or "")
                spans = sorted(strict + shipped.value.more_spans(text or "", strict))
                row = [*(sum(s[0] == kind for s in strict) for kind in range(len(STRICT_KINDS))), len(spans),
                       hashlib.sha256(span_list(strict).encode()).hexdigest(), span_list(spans)]
                rows.append([*row, redact(text, spans) if text else text] if redacted else row)
            if rows:
                types = [pa.int64() if name.startswith("n_") else pa.string() for name in names]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *[pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]],
                    ["kept", *names])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), "text")
    columns = [f"{name} {'long' if name.startswith('n_') else 'string'}" for name in names]
    return rows.mapInArrow(find, f"kept {rows.schema['kept'].dataType.simpleString()}, {', '.join(columns)}")


def redact_documents(docs: DataFrame) -> DataFrame:
    """Return all documents with personal data redacted; ``n_chars``, where present, follows the new text."""
    found = find_personal_data(docs, train_spans(docs), redacted=True, keep=tuple(docs.columns))
    text = F.col("redacted")
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*[changed[c].alias(c) if c in changed else F.col(f"kept.`{c}`") for c in docs.columns])


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts, and where it stands."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return find_personal_data(docs, train_spans(docs)).select("kept.doc_id", *[f"n_{k}" for k in STRICT_KINDS], "n_spans", "base_sha256", "spans")
