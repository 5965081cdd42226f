"""Personal data in texts: generous span patterns, boosted trees over format and context, redaction."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.session import shared_dir

KINDS = ("email", "ip", "card", "phone")

#: What always counts, given that the check below holds. Possessive repeats match what
#: greedy ones would, without trying again; a match starts only where a run starts.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9])(?<![0-9][\x20-]))[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generous forms of the same kinds; most of what they match is something else, and the trees decide.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?:\x20?[\[({](?:at|AT)[\])}]\x20?|\x20(?:at|AT|@)\x20)[A-Za-z0-9-]{1,64}+"
    r"(?:(?:\x20?[\[({](?:dot|DOT)[\])}]\x20?|\x20(?:dot|DOT)\x20|\.)[A-Za-z0-9-]{1,64}+)++",
    "ip": r"(?<![0-9A-Za-z.:])(?:(?:[0-9]{1,3}(?:\x20?[\[(]\.[\])]\x20?|\x20\.\x20)){3}[0-9]{1,3}"
    r"|(?:[0-9A-Fa-f]{1,4}:{1,2}){3,7}[0-9A-Fa-f]{1,4})(?![0-9A-Za-z:])",
    "card": r"(?<![0-9A-Za-z.+-])[0-9]{4}(?:[\x20./_-]{1,3}[0-9]{3,6}){2,4}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z.+#/-])(?:0[0-9]{8,12}|(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[\x20./-]{1,2}[0-9]{2,8}){1,5})(?![0-9A-Za-z])",
}
#: A text without this character holds no span of the kind; saves the pattern search.
SIGN = {"email": "@", "phone": "+"}
SPAN = "array<struct<start:int,stop:int,kind:int,base:boolean,value:string,before:string>>"


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def luhn(value: str) -> str:
    """SQL: whether a string's digits have a valid Luhn sum."""
    doubled = "(cast(substr(d, size_d - i, 1) as int) * (1 + i % 2))"
    total = f"aggregate(sequence(0, size_d - 1), 0, (s, i) -> s + {doubled} - if({doubled} > 9, 9, 0))"
    total = total.replace("size_d", "length(d)")
    return f"(length({_digits(value)}) > 0 and transform(array({_digits(value)}), d -> {total} % 10 = 0)[0])"


def base_check(kind: str, value: str) -> str:
    """SQL: the further condition on a match of a base pattern."""
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return {
        "email": "true",
        "ip": rf"{value} rlike r'^{part}(?:\.{part}){{3}}$'",
        "card": f"(length({_digits(value)}) between 12 and 19 and {luhn(value)})",
        "phone": f"length({_digits(value)}) between 9 and 15",
    }[kind]


def _spans(kind: str, pattern: str, base: bool) -> str:
    """SQL: all matches of a pattern in ``body`` with their places in code points.

    The text is split at the matches; a match starts after all earlier pieces and matches.
    """
    number = KINDS.index(kind)
    start = "a.place + length(get(m.gaps, i))"
    span = (
        f"struct({start} as start, {start} + length(get(m.found, i)) as stop, {number} as kind, {str(base).lower()} as base, "
        "get(m.found, i) as value, right(get(m.gaps, i), 16) as before)"
    )
    walk = (
        f"aggregate(sequence(0, size(m.found) - 1), struct(0 as place, cast(array() as {SPAN}) as spans), "
        f"(a, i) -> struct({start} + length(get(m.found, i)) as place, array_append(a.spans, {span}) as spans), a -> a.spans)"
    )
    regex = f"r'{pattern}'"
    matches = f"struct(regexp_extract_all(body, {regex}, 0) as found, split(body, {regex}, -1) as gaps)"
    sign = SIGN.get(kind, "") if base else ""
    some = (f"contains(body, '{sign}') and " if sign else "") + f"body rlike {regex}"
    return f"case when {some} then transform(array({matches}), m -> {walk})[0] else cast(array() as {SPAN}) end"


def candidates(docs: DataFrame) -> DataFrame:
    """Every row with its candidate spans: checked base ones (``sure``) and ``loose`` ones.

    A loose span that lies within a base one is left out.
    """
    body = docs.select("doc_id", F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("body"))
    sure = [f"filter({_spans(k, p, True)}, x -> {base_check(k, 'x.value')})" for k, p in BASE.items()]
    body = body.withColumn("sure", F.expr(f"concat({', '.join(sure)})"))
    loose = F.expr(f"concat({', '.join(_spans(k, p, False) for k, p in LOOSE.items())})")
    return body.withColumn("loose", loose).withColumn(
        "loose", F.expr("filter(loose, x -> not exists(sure, y -> y.start <= x.start and y.stop >= x.stop))")
    )


GROUPS = "split(x.value, '[^0-9A-Za-z]+')"
#: Words before a span that speak for personal data, and those that number something else.
CONTACT_WORDS = "mail email phone tel telefon call fax mobile handy card karte visa contact kontakt correo llame appelez carte tarjeta address".split()
COUNTER_WORDS = "no nr id isbn order version ref part item invoice serial page seite on since date total rechnung facture pedido score room look".split()
#: Small whole-numbered features of a candidate ``x``: its form and the text before it.
FEATURES = {
    "kind": "x.kind",
    "digits": f"least(20, length({_digits('x.value')}))",
    "groups": f"least(9, size({GROUPS}))",
    "longest": f"least(12, array_max(transform({GROUPS}, g -> length(g))))",
    "brackets": r"cast(x.value rlike r'[\[({]' as int)",
    "luhn": f"cast({luhn('x.value')} as int)",
    "zero": r"cast(x.value rlike r'^\(?0' as int)",
    "dated": r"cast(x.value rlike r'^(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{2,4}|(?:19|20)[0-9]{2}[\x20./-]+[0-9]{2,4}.*)$' as int)",
    "domain": r"cast(lower(x.value) rlike r'(?:\.|dot[\])}]?\x20?)(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it)$' as int)",
    "named": f"cast(lower(x.before) rlike '(?:^|[^a-z])(?:{'|'.join(CONTACT_WORDS)})[^a-z]*$' as int)",
    "numbered": f"cast(lower(x.before) rlike '(?:^|[^a-z])(?:{'|'.join(COUNTER_WORDS)})[^a-z]*$' as int)",
}
#: Forms of made-up spans that teach the trees: ``#`` is a digit, ``?`` a letter, ``%`` a hexadecimal digit.
FORMS = {
    "email": [
        "?????.????? at ?????? dot com", "????## [at] ?????? [dot] org", "?????(at)???????.de", "??????? @ ??????.fr", "?????? at ?????.net",
        "????-??? AT ?????? DOT COM", "??_????? (at) ???? (dot) co (dot) uk",
    ],
    "ip": ["1##[.]1##[.]#[.]##", "1## . 1## . ## . #", "2001:0db8:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%", "2001:db8::%%%%:%%%%", "fe80::%%%%:%%%%:%%%%:%%%%"],
    "card": ["####.####.####.####", "#### / #### / #### / ####", "####_####_####_####", "3###.######.#####"],
    "phone": [
        "(###) ###-####", "###-###-####", "###.###.####", "### ### ####", "0### ######", "0##/#######", "00## ### ######", "0# ## ## ## ##",
        "0##########", "9## ### ###",
    ],
}
#: Forms that the patterns take for personal data although they are dates, numbers, times or plain words.
OTHER_FORMS = [
    "20##-0#-1#", "1#.0#.20##", "0#/2#/20##", "19##-20##", "20##/##", "## ###", "### ###", "1## ### ###", "978-#-##-######-#", "##.##.##-##", "###-#####",
    "1#:##:##:##", "%%:%%:%%:%%:%%:%%", "####.####.####.####", "#### #### #### ####", "####-####-####", "##.##", "###.##", "#### ####",
    "?????? at ??????? dot ?????", "?? at ????.???????", "????? at ???.???", "????? @ ##.##",
]
ROUNDS = 60
RATE = 0.3
#: Made-up spans that the trees are fitted to.
EXAMPLES = 12_000


@dataclass(frozen=True)
class Tree:
    """Two levels of splits ``feature <= value``, and the four leaves' contributions."""

    first: tuple[str, int]
    second: tuple[tuple[str, int], tuple[str, int]]
    leaves: tuple[float, float, float, float]

    def value(self, row: dict[str, int]) -> float:
        side = row[self.first[0]] > self.first[1]
        feature, cut = self.second[side]
        return self.leaves[2 * side + (row[feature] > cut)]

    def sql(self) -> str:
        top, left, right = (f"f.{name} <= {cut}" for name, cut in (self.first, *self.second))
        a, b, c, d = (f"{leaf!r}D" for leaf in self.leaves)
        return f"if({top}, if({left}, {a}, {b}), if({right}, {c}, {d}))"


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and, for each kind, the score from which a span is taken."""

    trees: tuple[Tree, ...]
    thresholds: tuple[float, ...]


def made_up_spans(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """``count`` invented texts, each with one span whose nature is known.

    Half of the spans are personal data in a loose form, half are something else that looks
    like it. A fitting word stands before two in five, any word before the others. Cards have a
    valid Luhn sum and other numbers don't. Returns ``doc_id``, ``text``, ``start``, ``stop``
    and ``kind`` (null: no personal data). The same seed gives the same texts.
    """

    def draw(salt: int | str, size: int | str) -> str:
        return f"cast(pmod(xxhash64(id, {seed}, {salt}), {size}) as int)"

    def pick(salt: int, values: list[str]) -> str:
        return f"get(array({', '.join(map(repr, values))}), {draw(salt, len(values))})"

    def fill(form: str) -> str:
        """SQL: the form with its marks replaced by drawn characters."""
        marks = {"#": "0123456789", "?": "abcdefghijklmnopqrstuvwxyz", "%": "0123456789abcdef"}
        cases = " ".join(f"when '{m}' then substr('{chars}', 1 + {draw('i', len(chars))}, 1)" for m, chars in marks.items())
        return f"array_join(transform(sequence(1, length({form})), i -> case substr({form}, i, 1) {cases} else substr({form}, i, 1) end), '')"

    kinds = " ".join(f"when {k} then {pick(-2, FORMS[kind])}" for k, kind in enumerate(KINDS))
    last = "filter(transform(sequence(0, 9), n -> concat(left(value, length(value) - 1), n)), v -> {} " + luhn("v") + ")[0]"
    word = fill("left('????????', 3 + " + draw(-3, 6) + ")")
    counter, contact = pick(-6, COUNTER_WORDS), pick(-6, CONTACT_WORDS)
    numbered = "kind is null and form like '####%####'"
    drawn = (
        spark.range(count)
        .withColumn("kind", F.expr(f"if({draw(-1, 2)} = 0, {draw(-4, len(KINDS))}, null)"))
        .withColumn("form", F.expr(f"case kind {kinds} else {pick(-2, OTHER_FORMS)} end"))
        .withColumn("value", F.expr(fill("form")))
        .withColumn("value", F.expr(f"case when kind = 2 then {last.format('')} when {numbered} then {last.format('not')} else value end"))
        .withColumn("word", F.expr(f"case when {draw(-5, 5)} > 1 then {word} when kind is null then {counter} else {contact} end"))
    )
    start = F.length("word") + 6
    return drawn.select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit("Then "), "word", F.lit(" "), "value", F.lit(" and so on")).alias("text"),
        start.alias("start"),
        (start + F.length("value")).alias("stop"),
        "kind",
    )


def _best_split(rows: list[tuple[dict[str, int], float, float]]) -> tuple[str, int]:
    """The split of (features, gradient, weight) rows that gains most."""
    best, chosen = -1.0, ("kind", 0)
    whole = (sum(g for _, g, _ in rows), sum(w for _, _, w in rows))
    for name in FEATURES:
        sums: dict[int, tuple[float, float]] = {}
        for f, g, w in rows:
            gradient, weight = sums.get(f[name], (0.0, 0.0))
            sums[f[name]] = (gradient + g, weight + w)
        low = (0.0, 0.0)
        for cut in sorted(sums):
            low = (low[0] + sums[cut][0], low[1] + sums[cut][1])
            gain = low[0] ** 2 / (low[1] + 1.0) + (whole[0] - low[0]) ** 2 / (max(whole[1] - low[1], 0.0) + 1.0)
            if gain > best + 1e-12:
                best, chosen = gain, (name, cut)
    return chosen


def fit_spans(examples: DataFrame, precision: float = 0.95) -> SpanModel:
    """Boost trees on the loose candidates of texts whose personal data is known.

    ``examples`` is like the result of :func:`made_up_spans`. A candidate is real if it is the
    known span, of the same kind. Pass a bounded number of examples: the driver receives one sum
    for each combination of features. Trees learn from two thirds of them. The other third sets
    the threshold of each kind: the lowest score from which ``precision`` of the candidates are
    real.
    """
    real = "x.kind <=> row.kind and x.start = row.start and x.stop = row.stop"
    features = [F.expr(e).cast("int").alias(n) for n, e in FEATURES.items()]
    # Stored before they are used in many expressions, each of which would make them anew.
    shared_dir(examples.sparkSession)
    spans = candidates(examples.checkpoint()).select("row", F.explode("loose").alias("x")).checkpoint()
    tuples = spans.select(*features, F.expr("row.doc_id % 3 = 0").alias("tested"), F.expr(real).cast("int").alias("label"))
    sums = tuples.groupBy(*FEATURES, "tested").agg(F.sum("label").alias("real"), F.count("*").alias("all")).collect()
    parts: dict[bool, list[tuple[dict[str, int], float, float]]] = {False: [], True: []}
    for r in sorted(sums):
        parts[r["tested"]].append(({n: r[n] for n in FEATURES}, float(r["real"]), float(r["all"])))
    rows = parts[False]
    scores = [0.0] * len(rows)
    trees: list[Tree] = []
    for _ in range(ROUNDS if rows else 0):
        chance = [1 / (1 + math.exp(-s)) for s in scores]
        graded = [(f, real - n * p, n * p * (1 - p)) for (f, real, n), p in zip(rows, chance, strict=True)]
        first = _best_split(graded)
        sides = [[r for r in graded if (r[0][first[0]] > first[1]) == side] for side in (False, True)]
        second = tuple(_best_split(own) if own else ("kind", 0) for own in sides)
        leaves = []
        for own, (name, cut) in zip(sides, second, strict=True):
            for side in (False, True):
                leaf = [(g, w) for f, g, w in own if (f[name] > cut) == side]
                leaves.append(RATE * sum(g for g, _ in leaf) / (sum(w for _, w in leaf) + 1.0))
        trees.append(Tree(first, second, tuple(leaves)))
        scores = [s + trees[-1].value(f) for s, (f, _, _) in zip(scores, rows, strict=True)]
    thresholds = []
    for kind in range(len(KINDS)):
        own = sorted(((sum(t.value(f) for t in trees), r, n) for f, r, n in parts[True] if f["kind"] == kind), reverse=True)
        least, hits, taken = math.inf, 0.0, 0.0
        for place, (score, r, n) in enumerate(own):
            hits, taken = hits + r, taken + n
            if hits >= precision * taken and own[place + 1 : place + 2] != own[place : place + 1]:
                least = score
        thresholds.append(least if least < math.inf else 1e9)
    return SpanModel(tuple(trees), tuple(thresholds))


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Emails, IP addresses, card and phone numbers in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are kept, null texts count as empty.
    Base spans always stay. Looser candidates, such as ``name at host dot com`` or a phone number
    without a country, are added where the trees score them at their kind's threshold or above.
    Without a ``model``, trees are fitted to :data:`EXAMPLES` made-up spans.

    Returns ``doc_id``, ``row`` (all given columns), ``body`` (the text), ``sure`` and
    ``added``: arrays of spans with ``start`` and ``stop`` (code points, end exclusive),
    ``kind`` (place in :data:`KINDS`) and ``value``.
    """
    model = model or fit_spans(made_up_spans(docs.sparkSession, EXAMPLES))
    form = f"named_struct({', '.join(f'{n!r}, {e}' for n, e in FEATURES.items())})"
    total = " + ".join(t.sql() for t in model.trees) or "0D"
    least = f"get(array({', '.join(f'{t!r}D' for t in model.thresholds)}), x.kind)"
    added = F.expr(f"filter(loose, x -> transform(array({form}), f -> {total})[0] >= {least} - 1e-9D)")
    return candidates(docs).withColumn("added", added).drop("loose")


def _listed(spans: str) -> str:
    names = ", ".join(f"'{k}'" for k in KINDS)
    ordered = f"array_sort(transform({spans}, x -> struct(x.start as start, x.kind as kind, x.stop as stop)))"
    return f"array_join(transform({ordered}, x -> concat_ws(':', get(array({names}), x.kind), x.start, x.stop)), ',')"


def span_lists(found: DataFrame) -> DataFrame:
    """Counts per kind and the spans as text, ``kind:start:stop`` in order of their start."""
    counts = {f"n_{k}": F.expr(f"cast(size(filter(sure, x -> x.kind = {i})) as long)") for i, k in enumerate(KINDS)}
    return found.select(
        "doc_id",
        *(c.alias(n) for n, c in counts.items()),
        F.expr(_listed("sure")).alias("base_spans"),
        F.expr(_listed("concat(sure, added)")).alias("spans"),
    )


def redact(found: DataFrame) -> DataFrame:
    """The given columns, with every span of ``text`` replaced by its kind in brackets.

    Where spans overlap, the earliest is replaced and the rest of the others is removed.
    """
    names = ", ".join(f"'[{k.upper()}]'" for k in KINDS)
    ordered = "array_sort(transform(concat(sure, added), x -> struct(x.start as start, x.stop as stop, x.kind as kind)))"
    step = (
        "struct(greatest(a.place, x.stop) as place, concat(a.text, if(x.start >= a.place, "
        f"concat(substr(body, a.place + 1, x.start - a.place), get(array({names}), x.kind)), '')) as text)"
    )
    whole = f"aggregate({ordered}, struct(0 as place, '' as text), (a, x) -> {step}, a -> concat(a.text, substr(body, a.place + 1)))"
    text = F.expr(f"case when size(sure) + size(added) = 0 then row.text else {whole} end")
    return found.select(F.col("row").withField("text", text).alias("row")).select("row.*")
