"""Personal data in texts: strict patterns, and a span classifier trained by weak supervision.

Strict patterns find e-mail and IP addresses, payment cards and international phone numbers.
Looser ones propose further candidates: long keys, numbers that fail the strict rules, and
names of people that begin with a listed given name. Three kinds of labelers vote on every
candidate: how the value is written, lists of names and of known beginnings and endings, and
the words before it. Expectation-maximisation estimates how reliable each labeler is from how
the votes agree, and its verdicts train a logistic classifier that decides on the further
candidates. Strict matches always stay.

The work on a text grows with its length and, but for a logarithm, with its matches.

Everything runs in Spark's own functions; the votes reach the driver as counts by pattern,
whose number does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.order_minhash import let
from sparkprep.session import read_table, work_path

#: Possessive forms of the patterns: the same matches, without retries that grow with a text's runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
NUMBER = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KEY = r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+"
BYTE = r"0*(?:[0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
STRICT = ["email", "ip", "card", "phone"]
FURTHER = ["number", "key", "name"]

#: Common given names, and those that are also words or places.
GIVEN_NAMES = """
Aaron Adam Alan Albert Alexander Alice Amanda Amy Andrea Andrew Angela Ann Anna Anthony Antonio Arthur Barbara Benjamin Betty
Brenda Brian Carlos Carol Caroline Catherine Charles Christine Christopher Cynthia Daniel David Deborah Dennis Diana Donald Dorothy
Edward Elizabeth Emily Emma Eric Eva Frances Gary George Gerald Hannah Harold Heather Helen Henry Isabella Jacob James Janet Jason
Jeffrey Jennifer Jessica Joan John Jonathan Jose Joseph Joshua Juan Judith Julia Karen Katherine Kathleen Keith Kenneth Kevin Kimberly
Larry Laura Lauren Linda Lisa Louis Lucas Margaret Maria Marie Martha Martin Mary Matthew Megan Melissa Michael Michelle Nancy Nathan
Nicholas Nicole Olivia Pamela Patricia Patrick Paul Peter Philip Rachel Raymond Rebecca Richard Robert Roger Ronald Ruth Ryan Samantha
Samuel Sandra Sarah Scott Sharon Sofia Sophia Stephanie Stephen Steven Susan Teresa Thomas Timothy Walter William Zachary
""".split()
AMBIGUOUS_NAMES = "Austin Carson Charlotte Dean Faith Florence Frank Grace Grant Hope Jack Jordan Joy Mark Rose Victoria Virginia Will".split()
NAME = rf"(?=[A-Z][a-z]++\x20\p{{Lu}})(?<!\p{{L}})(?:{'|'.join(GIVEN_NAMES + AMBIGUOUS_NAMES)})\x20(?:\p{{Lu}}\.\x20)?+\p{{Lu}}[\p{{L}}'-]*\p{{Ll}}(?!\p{{L}})"

#: Known beginnings and endings that speak for a value of a kind, and those that speak against it.
KNOWN = {
    "email": (r"\.(?:com|org|net|edu|gov|io|de|fr|es|uk|eu)$", r"^(?:noreply|no-reply|example)@"),
    "ip": (r"^(?:[1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\.", r"^(?:0|10|127|255)\.|^192\.168\."),
    "card": (r"^(?:4|5[1-5]|2[2-7]|6011|65|35)", r"^0"),
    "phone": (r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])", r"^\+0"),
    "number": (r"^0[1-9][0-9 -]{6,12}$|^[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}$", r"^(?:19|20)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{2}$"),
    "key": (r"^(?:sk-|pk-|ghp_|xox|AKIA|eyJ)|^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$", r"^[a-z]+(?:[-_][a-z0-9]+){2,}$"),
    "name": (rf"^(?:{'|'.join(GIVEN_NAMES)})\x20", r"\x20(?:Avenue|Bridge|City|College|County|Hospital|House|Island|Park|River|School|Street|University)$"),
}
#: Ways of writing a value that speak for personal data of a kind, and those that speak against it.
FORMS = {
    "email": (r"\.[A-Za-z]{2,}$", r"[0-9]$"),
    "ip": (r"^(?:0|[1-9][0-9]*)(?:\.(?:0|[1-9][0-9]*)){3}$", r"^0[0-9]|\.0[0-9]"),
    "card": (r"^[0-9]{16,19}$|^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$", r"^[0-9]{1,3}[ -]"),
    "phone": (r"^\+[0-9]{1,3}[ (.-]|^\+[0-9]{10,13}$", r"[ ().-]{4}"),
    "number": (r"^\(|^[0-9]{3}([ -])[0-9]{2,3}\1[0-9]{4}$", r"^(?:[0-9][ -]?){19}|^(?!0)(?:[0-9]{1,2}[ -]){4}"),
    "key": (r"^[0-9]*+(?:[A-Za-z]++[0-9]++){3}", r"^[A-Za-z]++[0-9]{1,4}$"),
    "name": (r"\x20\p{Lu}\.\x20", r"\x20\p{L}{1,2}$"),
}
#: Words before a value that speak for or against personal data; up to three others may lie between, and the nearest counts.
CUE_WORDS = r"(?:mail|phone|mobile|account|iban|ssn|address|login|password|passwd|secret|token|(?<!\p{L})(?:contact|tel|call|fax|card|visa|social security|user|api.?key|key|my name|dear|mrs?|patient|customer|sincerely|regards))(?!\p{L})"
COUNTER_WORDS = r"(?<!\p{L})(?:version|isbn|issn|order|invoice|item|page|chapter|ref|build|commit|sha|hash|serial|figure|table)(?!\p{L})"
BETWEEN = r"(?:[^\p{L}\n!?;]++\p{L}++){0,3}[^\p{L}]*+$"
CUES = rf"{CUE_WORDS}(?!.*{COUNTER_WORDS}){BETWEEN}"
COUNTER_CUES = rf"{COUNTER_WORDS}(?!.*{CUE_WORDS}){BETWEEN}"
REACH = 48
LABELERS = ["form", "list", "context"]
#: Share of personal data among the candidates that are no strict matches. Two labelers must speak for a name: most are in the public eye.
SHARES = {"number": 0.3, "key": 0.3, "name": 0.065}
PIECE = 1024


def powers_of_two() -> Column:
    return F.array(*(F.lit(1 << k) for k in range(31)))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running results of an associative function along an array, in as many passes as its length has binary digits."""

    def reach_back(now: Column, far: Column) -> Column:
        return F.transform(now, lambda x, i: F.when(i >= far, combine(F.get(now, i - far), x)).otherwise(x))

    return F.aggregate(F.filter(powers_of_two(), lambda far: far < F.size(values)), values, reach_back)


def count_below(ascending: Column, limit: Column) -> Column:
    """How many numbers of an ascending array lie below a limit, by halving."""
    steps = F.reverse(F.filter(powers_of_two(), lambda step: step <= F.size(ascending)))
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(ascending, at + step - 1) < limit, step).otherwise(0))


def covering(spans: Column) -> Column:
    """What ``overlaps`` needs to know of an array of spans: their starts in order, and how far those up to each one reach."""
    ordered = F.sort_array(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["stop"].alias("stop"))))
    return let(ordered, lambda o: F.struct(o["start"].alias("starts"), let(o["stop"], lambda stops: running(stops, F.greatest)).alias("reach")))


def overlaps(span: Column, covered: Column) -> Column:
    """Whether a span shares a character with any of those that ``covering`` describes."""
    return F.coalesce(F.get(covered["reach"], count_below(covered["starts"], span["stop"]) - 1) > span["start"], F.lit(False))


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right: start, stop (in characters), value, the text shortly before and the character after."""

    def located(found: Column) -> Column:
        each = F.sequence(F.lit(0), F.size(found["value"]) - 1)
        sizes = F.transform(each, lambda i: F.char_length(found["gap"][i]) + F.char_length(found["value"][i]))
        stops = let(sizes, lambda s: running(s, lambda a, b: a + b))
        end = lambda part, i: F.right(F.get(found[part], i), F.lit(REACH))
        before = lambda i: F.lower(F.right(F.concat_ws("", end("gap", i - 1), end("value", i - 1), end("gap", i)), F.lit(REACH)))
        span = lambda e: F.transform(each, lambda i: F.struct(
            (e[i] - F.char_length(found["value"][i])).alias("start"), e[i].alias("stop"), found["value"][i].alias("value"), before(i).alias("before"), F.left(found["gap"][i + 1], F.lit(1)).alias("after")))
        return let(stops, span)

    none = F.array().cast("array<struct<start:int,stop:int,value:string,before:string,after:string>>")
    both = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), F.split(text, pattern, -1).alias("gap"))
    return F.when(text.rlike(pattern), let(both, located)).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit of a digit string is right."""

    def part(total: Column, i: Column) -> Column:
        digit = F.substr(number, F.char_length(number) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.char_length(number) - 1), F.lit(0), part) % 10 == 0


def candidates(text: Column) -> Column:
    """Strict matches and further candidates of a text, with the labelers' votes (1, 0 or -1) and shape."""

    def is_card(x: Column) -> Column:
        return let(digits(x["value"]), lambda d: F.when(F.char_length(d).between(16, 19), passes_luhn(d)).otherwise(False))

    def voted(spans: Column, kind: str) -> Column:
        vote = lambda v, yes, no: F.when(v.rlike(no), -1).when(v.rlike(yes), 1).otherwise(0)
        return F.transform(spans, lambda x: F.struct(
            F.lit(kind).alias("kind"), x["start"].alias("start"), x["stop"].alias("stop"), vote(x["value"], *FORMS[kind]).alias("form"),
            vote(x["value"], *KNOWN[kind]).alias("list"), vote(x["before"], CUES, COUNTER_CUES).alias("context"),
            F.least(F.floor((x["stop"] - x["start"]) / 8).cast("int"), F.lit(5)).alias("shape")))

    def with_area_code(x: Column) -> Column:
        """Begin a number at the area code in parentheses before it, if there is one."""
        code = F.regexp_extract(x["before"], r"\([0-9]{2,5}\)[\x20-]?$", 0)
        size = F.char_length(code)
        before = F.left(x["before"], F.char_length(x["before"]) - size)
        return F.struct((x["start"] - size).alias("start"), x["stop"].alias("stop"), F.concat(code, x["value"]).alias("value"), before.alias("before"), x["after"].alias("after"))

    def with_numbers(numbers: Column) -> Column:
        cards = F.filter(numbers, is_card)
        strict = F.concat(
            voted(matches(text, EMAIL), "email"),
            voted(F.filter(matches(text, IP), lambda x: x["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")), "ip"),
            voted(cards, "card"),
            voted(F.filter(matches(text, PHONE), lambda x: F.char_length(digits(x["value"])).between(8, 15)), "phone"),
        )
        others = F.filter(F.transform(numbers, with_area_code), lambda x: F.char_length(digits(x["value"])) >= 7)
        keys = F.filter(matches(text, KEY), lambda x: x["value"].rlike("[0-9]") & x["value"].rlike("[A-Za-z]"))
        in_word = lambda x: x["before"].rlike(r"[\p{L}_]$") | x["after"].rlike(r"[\p{L}_]")
        apart = lambda k: let(covering(k), lambda c: F.filter(others, lambda x: ~(in_word(x) & overlaps(x, c))))  # digits in a key are part of it
        further = let(keys, lambda k: F.concat(voted(apart(k), "number"), voted(k, "key"), voted(matches(text, NAME), "name")))
        free = lambda s: let(covering(s), lambda c: F.filter(further, lambda x: ~overlaps(x, c)))
        return let(strict, lambda s: F.concat(s, free(s)))

    return let(matches(text, NUMBER), with_numbers)


def fit_span_classifier(spans: DataFrame) -> dict[tuple[str, object], float]:
    """Weights of the span classifier by feature, from rows of kind, votes and shape.

    The labelers' reliabilities and the verdicts on each pattern of votes come from
    expectation-maximisation; logistic regression then learns the verdicts on the further
    candidates from kind, votes and shape. Without such candidates there are no weights.

    Votes cannot tell how many of the values without any vote are personal data. So the share
    of each kind is given: strict matches mostly are, further candidates mostly are not. Each
    labeler is judged by what the others and that share say of the values it votes on; a lone
    vote on a further candidate says nothing about its labeler. It starts as right in 80 of 100
    votes. One that is wrong in more than half of them loses its say.
    """
    patterns = spans.groupBy("kind", *LABELERS, "shape").count().orderBy("kind", *LABELERS, "shape").collect()
    further = np.array([r["kind"] in FURTHER for r in patterns], bool)
    if not further.any():
        return {}
    votes = np.array([[r[v] for v in LABELERS] for r in patterns], float)
    count = np.array([r["count"] for r in patterns], float)
    share = np.array([SHARES.get(r["kind"], 0.95) for r in patterns])
    prior = np.log(share / (1 - share))
    judged = (votes != 0) & (~further | ((votes != 0).sum(axis=1) > 1))[:, None]
    right = np.full(len(LABELERS), 0.8)
    for _ in range(100):
        say = votes * np.maximum(np.log(right / (1 - right)), 0)
        evidence = prior + say.sum(axis=1)
        others = 1 / (1 + np.exp(say - evidence[:, None]))
        agreed = np.where(votes > 0, others, 1 - others) * judged
        right = np.clip((8 * 0.8 + count @ agreed) / (8 + count @ judged), 0.05, 0.93)
    verdicts = 1 / (1 + np.exp(-evidence))

    rows = [[("kind", r["kind"]), ("shape", r["shape"]), *((v, r[v]) for v in LABELERS)] for r in patterns if r["kind"] in FURTHER]
    names = sorted({f for row in rows for f in row}, key=repr)
    x = np.array([[float(f in row) for f in names] for row in rows])
    # Each pattern counts by the logarithm of its number, so that a frequent one does not drown the others.
    size, wanted, weights = 1 + np.log(count[further]), verdicts[further], np.zeros(len(names))
    for _ in range(50):
        chance = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (size * (wanted - chance)) - 1e-4 * weights
        weights += np.linalg.solve((x.T * (size * np.maximum(chance * (1 - chance), 0.02))) @ x + 1e-4 * np.eye(len(names)), slope)
    return {f: float(w) for f, w in zip(names, weights)}


def accepted(found: Column, weights: dict[tuple[str, object], float]) -> Column:
    """Strict matches, and the further candidates that the classifier takes for personal data."""
    def score(x: Column) -> Column:
        total = F.lit(0.0)
        for (name, value), weight in weights.items():
            total = total + F.when(x[name] == F.lit(value), F.lit(weight)).otherwise(0.0)
        return total

    return F.filter(found, lambda x: x["kind"].isin(STRICT) | (score(x) >= 0))


def written(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:stop`` of the spans, by kind as listed, then start."""
    order = F.create_map(*(F.lit(v) for i, k in enumerate(kinds) for v in (k, i)))
    listed = F.sort_array(F.transform(F.filter(spans, lambda x: x["kind"].isin(kinds)), lambda x: F.struct(order[x["kind"]].alias("o"), x["start"].alias("start"), x["stop"].alias("stop"), x["kind"].alias("kind"))))
    return F.array_join(F.transform(listed, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["stop"].cast("string"))), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first stands for all."""

    def replaced(ordered: Column, pieces: Column) -> Column:
        def part(start: Column, stop: Column) -> Column:
            """Characters of the text, looked up in its pieces: counting from its start each time would take too long."""
            first = F.floor(start / PIECE).cast("int")
            near = F.array_join(F.slice(pieces, first + 1, F.floor(stop / PIECE).cast("int") - first + 1), "")
            return F.substr(near, start - first * PIECE + 1, F.greatest(stop - start, F.lit(0)))

        def with_reach(reach: Column) -> Column:
            done = lambda i: F.coalesce(F.get(reach, i - 1), F.lit(0))
            marked = F.transform(ordered, lambda x, i: F.when(x["start"] < done(i), "").otherwise(F.concat(part(done(i), x["start"]), F.lit("["), F.upper(x["kind"]), F.lit("]"))))
            return F.concat(F.array_join(marked, ""), part(F.element_at(reach, -1), F.char_length(text)))

        return let(let(ordered["stop"], lambda stops: running(stops, F.greatest)), with_reach)

    ordered = F.sort_array(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["stop"].alias("stop"), x["kind"].alias("kind"))))
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.when(F.size(spans) == 0, text).otherwise(let(ordered, lambda o: let(pieces, lambda p: replaced(o, p))))


def redact_documents(docs: DataFrame, text: str) -> DataFrame:
    """Replace personal data in a text column; null texts stay null, other columns stay as they are."""
    weights = fit_span_classifier(docs.select(F.inline(candidates(F.coalesce(F.col(text), F.lit(""))))))
    clean = let(accepted(candidates(F.col(text)), weights), lambda spans: redacted(F.col(text), spans))
    return docs.withColumn(text, F.when(F.col(text).isNotNull(), clean))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document: counts and digest of the strict ones, and all of them."""
    docs = read_table(spark, data_dir, "documents")
    path = work_path(spark, "spans")
    docs.select("doc_id", candidates(F.coalesce("text", F.lit(""))).alias("found")).write.parquet(path)
    found = spark.read.parquet(path)
    weights = fit_span_classifier(found.select(F.inline("found")))
    counts = [count_of(k).alias(f"n_{k}") for k in STRICT]
    return found.select("doc_id", *counts, F.sha2(written(F.col("found"), STRICT), 256).alias("base_sha256"), written(accepted(F.col("found"), weights), STRICT + FURTHER).alias("spans"))


def count_of(kind: str) -> Column:
    return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
