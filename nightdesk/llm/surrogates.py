"""Replace personal data by surrogates of the same kind and form.

A surrogate is derived from a secret key and the entity alone, so an entity has the same one everywhere.  All
entities of the corpus are compared: where two would share a surrogate, or a surrogate is somebody's real
datum, one of them gets another.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightdesk.llm.tables import read_table, row_key, stored

#: Forms of address, which tell a name's gender or (n) don't.  They also count in capitals.
TITLES = {"m": ["Mr.", "Mr", "Herr", "Monsieur", "Señor", "Sr.", "Г-н", "Господин"],
          "f": ["Mrs.", "Mrs", "Ms.", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra.", "Г-жа", "Госпожа"],
          "n": ["Dr.", "Dr", "Prof.", "Professor", "Доктор"]}
TITLES = {gender: [*own, *(t.upper() for t in own if t != t.upper())] for gender, own in TITLES.items()}
#: Syllables of surrogate names by script, and how given names end by script and gender.
SYLLABLES = {"latin": "ba be bo da de di ka ke ko la le li ma me mi na ne no ra re ri sa se so ta te to va ve vi".split(),
             "cyrillic": "ба бе бо да де ди ка ке ко ла ле ли ма ме ми на не но ра ре ри са се со та те то ва ве ви".split(),
             "han": list("安伯德方国海华建江静军兰丽林梅明平清山思天文小新雪燕阳永玉云志子")}
ENDINGS = {("latin", "m"): "n", ("latin", "f"): "na", ("cyrillic", "m"): "н", ("cyrillic", "f"): "на"}
_HAN = re.compile("[\u3400-\u9fff]")
#: Attempts that keep an entity's form.  Later ones add characters, so that surrogates never run out.
SAME_FORM = 3

#: Labels of secrets, in any case, and what follows them.  Tokens and keys are long and without blanks; passwords in
#: quotes may have blanks, and those without end before closing punctuation.
_KEY_LABEL = r"(?i:token|secret|(?:api|access|private|secret)[ _-]?key)"
_PASSWORD_LABEL = r"(?i:password|passwd|passphrase|pwd)"
_GIVEN = r"""["']?[ \t]*[:=][ \t]*["']?"""
_KEY = r"""(?<=")[^\s"]{16,}|[^\s"']{16,}"""
_PASSWORD = r"""(?<=")[^"\n]{4,}(?=")|(?<=')[^'\n]{4,}(?=')|[^\s"'](?:\S{4,}[^\s"'.,;)}\]]|\S{5,})"""
#: A capitalised word, or as many Han characters as most names have.
_NAME = r"(?:[\u3400-\u9fff]{2,3}|[^\W\d_a-zа-яß-ÿ][^\W\d_]+(?:-[^\W\d_]+)?)"
KINDS = {
    "email": r"[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)+",
    "credential": f"AKIA[0-9A-Z]{{16}}|{_KEY_LABEL}{_GIVEN}(?P<key>{_KEY})|{_PASSWORD_LABEL}{_GIVEN}(?P<password>{_PASSWORD})",
    "card": r"(?<![\d.])\d{4}(?:[ -]?\d{4}){3}(?![\d.]?\d)",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)|(?<![\w:.])(?:[\dA-Fa-f]{1,4}:){7}[\dA-Fa-f]{1,4}(?![\w:])"
               r"|(?<![\w:.])(?:[\dA-Fa-f]{1,4}:){1,6}(?::[\dA-Fa-f]{1,4}){1,6}(?![\w:])",
    "identity": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|(?<!\d)\d{2,4})[ .-]?\d{3}[ .-]\d{4}(?!\d)"
             r"|(?<!\w)\+\d{1,3}(?:[ .-]?\(?\d{2,5}\)?)(?:[ .-]?\d{2,8}){1,3}(?!\d)",
    "name": "|".join(f"(?<={re.escape(t)} ){_NAME}(?: {_NAME})?" for own in TITLES.values() for t in own),
}
_ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in KINDS.items()))
#: Texts without any of these hold no entity: labels of secrets end in a colon or an equals sign.
_TRACE = re.compile(r"[@\d:=]|AKIA|(?:%s) " % "|".join(re.escape(t) for own in TITLES.values() for t in own))


def _usual(name: str) -> str:
    """A name as it is written outside of headlines in capitals."""
    return name.title() if name.isupper() else name


def _untitled(text: str, known: dict[str, str], taken: list[slice]) -> Iterator[tuple[slice, list[tuple[str, str]]]]:
    """Further mentions of names that stand behind a form of address elsewhere in the text."""
    forms = sorted({form for name in known for form in (name, name.upper())}, key=len, reverse=True)
    one = "(?:%s)" % "|".join(map(re.escape, forms))
    edge = ("", "") if any(map(_HAN.search, forms)) else (r"(?<!\w)", r"(?!\w)")
    ends = {at.start: at.stop for at in taken}
    covered = 0
    for match in re.finditer(f"{edge[0]}{one}(?: {one})*{edge[1]}", text):
        covered = max([covered, *(ends.pop(k) for k in [k for k in ends if k < match.end()])])
        if match.start() >= covered:
            yield slice(*match.span()), [(known[_usual(n)], _usual(n)) for n in _parts(match[0], known)]


def _parts(mention: str, known: dict[str, str]) -> list[str]:
    return mention.split(" ") if all(_usual(n) in known for n in mention.split(" ")) else []


def entities(text: str | None) -> list[tuple[slice, list[tuple[str, str]]]]:
    """The place of each mention with its kinds and values, in a form that is the same for all mentions of an entity.

    A full name consists of two entities, so that the surname alone still refers to the same person.  Names count
    wherever they recur in the text, with or without a form of address; phone numbers by their last nine digits.
    """
    found: list[tuple[slice, list[tuple[str, str]]]] = []
    known: dict[str, str] = {}
    if not text or not _TRACE.search(text):
        return found
    for match in _ENTITY.finditer(text):
        kind = match.lastgroup
        # Of a labelled secret, only the secret itself.
        at = slice(*match.span("key" if match["key"] else "password" if match["password"] else 0))
        value = text[at]
        if kind == "name":
            gender = next(g for g, own in TITLES.items() if any(text.endswith(f"{t} ", 0, match.start()) for t in own))
            *given, surname = map(_usual, value.split(" "))
            for name in given:
                if known.get(name, "given n") == "given n":
                    known[name] = f"given {gender}"
            known.setdefault(surname, "surname")
            found.append((at, [("given", name) for name in given] + [("surname", surname)]))
        else:
            digits = re.sub(r"\D", "", value)
            plain = {"phone": digits[-9:], "card": digits, "identity": digits, "email": value.lower()}
            found.append((at, [(kind, plain.get(kind, value))]))
    if known:
        # One gender for all mentions of a given name.
        found = [(at, [(known[v] if k == "given" else k, v) for k, v in own]) for at, own in found]
        found += list(_untitled(text, known, [at for at, _ in found]))
        found.sort(key=lambda f: f[0].start)
    return [f for f in found if f[1]]


class _Draws:
    """Pseudo-random numbers that depend on the key, an entity and the attempt."""

    def __init__(self, key: bytes, *of: object):
        self.state = hashlib.blake2b(repr(of).encode(), key=key[:64]).digest()
        self.left = int.from_bytes(self.state)

    def pick(self, options):
        if self.left < 1 << 64:
            self.state = hashlib.blake2b(self.state).digest()
            self.left = int.from_bytes(self.state)
        self.left, k = divmod(self.left, len(options))
        return options[k]


def _same_form(value: str, draws: _Draws) -> str:
    """Every letter and digit replaced by one of its class; hexadecimal text stays hexadecimal."""
    lower = "abcdef" if re.fullmatch("[0-9a-f]+|[0-9A-F]+", value) else "abcdefghijklmnopqrstuvwxyz"
    classes = ["0123456789", lower, lower.upper()]
    return "".join(next((draws.pick(c) for c in classes if x in c), draws.pick(classes[1]) if x.isalpha() else x) for x in value)


def _check_digit(digits: str) -> int:
    return -sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The surrogate of an entity; another one for every ``attempt``, from the fourth on out of ever more."""
    draws = _Draws(key, kind, value, attempt)
    wider = max(0, attempt - SAME_FORM + 1)
    if kind == "email":
        name, _, domain = value.partition("@")
        return f"{_same_form(name + 'x' * wider, draws)}@{_same_form(domain.split('.')[0], draws)}.example.com"
    if kind == "address":
        if ":" in value or wider > SAME_FORM:
            groups = value.split(":") if not wider else ["ffff"] * 8
            return ":".join(_same_form(group, draws) for group in groups)
        if wider:
            return ".".join(str(draws.pick(range(1, 255))) for _ in range(4))
        return ".".join(str(draws.pick(range(10 ** (len(part) - 1) if len(part) > 1 else 1, min(10 ** len(part), 255))))
                        for part in value.split("."))
    if kind == "card":
        body = value[0] + _same_form(value[1:-1] + "0" * wider, draws)
        # A number that passes the checksum keeps doing so, and one that fails keeps failing.
        return body + str((_check_digit(body) + int(value[-1]) - _check_digit(value[:-1])) % 10)
    if kind in ("phone", "identity"):
        return draws.pick("23456789") + _same_form(value[1:] + "0" * wider, draws)
    if kind == "credential":
        if sum(x.isalpha() or x in "0123456789" for x in value) < 4:
            value = "x" * len(value)  # there are too few others of the same form
        value += "x" * wider
        return value[:4] + _same_form(value[4:], draws) if value.startswith("AKIA") else _same_form(value, draws)
    script = "han" if _HAN.search(value) else "cyrillic" if re.search("[Ѐ-ӿ]", value) else "latin"
    end = ENDINGS.get((script, kind[-1]), "") if kind.startswith("given") else ""
    length = len(value) if script == "han" else max(2, len(value) // 2)
    return "".join(draws.pick(SYLLABLES[script]) for _ in range(length + attempt)).capitalize() + end


def _written_as(mention: str, new: str) -> str:
    """The digits of ``new`` in the layout of ``mention``, whose first digits stay if it has more."""
    own = re.sub(r"\D", "", mention)
    digits = iter(own[:max(0, len(own) - len(new))] + new)
    return "".join(next(digits) if c.isdigit() else c for c in mention) + "".join(digits)


def replace(text: str | None, new: dict[tuple[str, str], str]) -> str | None:
    """``text`` with every mention of the entities in ``new`` replaced."""
    out, end = [], 0
    for at, found in entities(text):
        names = [new.get(entity, entity[1]) for entity in found]
        kind, mention = found[0][0], text[at]
        if kind in ("phone", "card", "identity"):
            written = _written_as(mention, names[0])
        else:
            written = " ".join(names)
            if (kind == "surname" or kind.startswith("given")) and mention.isupper():
                written = written.upper()
        out += [text[end:at.start], written]
        end = at.stop
    return text if not out else "".join(out) + text[end:]


def assign(found: DataFrame, key: bytes) -> DataFrame:
    """``(kind, value, surrogate)`` for the different entities of ``found``, all surrogates of a kind different."""
    def make(attempt: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kinds, values = (c.to_pylist() for c in batch.columns)
                made = [surrogate(k, v, key, attempt) for k, v in zip(kinds, values)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string())], ["kind", "value", "surrogate"])
        return run

    schema, attempt = "kind string, value string, surrogate string", 0
    every = stored(found.select("kind", "value").distinct(), "entities")
    real = every.select("kind", F.col("value").alias("surrogate"))
    left, done = every, None
    while True:
        made = left.mapInArrow(make(attempt), schema).withColumn("attempt", F.lit(attempt))
        both = made if done is None else made.unionByName(done)
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("attempt", "value"))
        free = both.withColumn("n", first).join(real.withColumn("real", F.lit(True)), ["kind", "surrogate"], "left")
        judged = stored(free.withColumn("good", (F.col("n") == 1) & F.col("real").isNull()), "surrogates")
        done = judged.where("good").select("kind", "value", "surrogate", "attempt")
        left = judged.where("not good").select("kind", "value")
        if left.isEmpty():
            return done.drop("attempt")
        attempt += 1


def pseudonymize(docs: DataFrame, key: bytes, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with surrogates for all personal data in ``text_col``, and ``n_entities``, the different ones replaced.

    Null, empty and clean texts stay as they are, repeated rows get the same surrogates, and an empty table gives an
    empty result.  The key is all that links surrogates to people: keep it secret, or throw it away.
    """
    keyed = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"), F.struct("*").alias("row"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k.as_py(), *entity) for k, t in zip(*batch.columns)
                    for entity in dict.fromkeys(e for _, own in entities(t.as_py()) for e in own)]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in range(3)], ["key", "kind", "value"])

    found = stored(keyed.select("key", "text").mapInArrow(find, "key string, kind string, value string").distinct(), "mentions")
    new = found.join(assign(found, key), ["kind", "value"]).groupBy("key").agg(
        F.collect_list(F.struct("kind", "value", "surrogate")).alias("new"))
    joined = keyed.join(new, "key", "left")

    @F.pandas_udf("string")
    def write(texts, new):
        return texts.combine(new, lambda t, own: replace(t, {(e["kind"], e["value"]): e["surrogate"] for e in own}))

    # Only texts with entities are sent to Python again.
    written = write(F.when(F.col("new").isNotNull(), F.col("text")), F.coalesce("new", F.array().cast(joined.schema["new"].dataType)))
    n = F.coalesce(F.size("new"), F.lit(0)).alias("n_entities")
    return joined.withColumn("text", F.coalesce(written, "text")).select(*(F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns), n)


def pseudonymized_documents(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with its personal data replaced; without a ``key``, one is drawn for this run and forgotten."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, key or secrets.token_bytes(32))
