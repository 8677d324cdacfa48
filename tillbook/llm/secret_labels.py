"""Bootstrap secret detection training data from an unlabelled corpus."""

import random
import re
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.character_network import CONTEXT
from tillbook.llm.secret_rules import (
    CANDIDATE_KIND,
    find_candidates,
    find_credential_values,
    find_rule_matches,
)
from tillbook.llm.tasks import Batches, map_batches, slice_batches

FINDING_COLUMNS = ["before", "value", "after", "is_secret", "stratum"]
FINDING_SCHEMA = (
    "before string, value string, after string, is_secret boolean, stratum string"
)
Finding = tuple[str, str, str, bool | None, str]

# Stratum for values that match a rule, and are therefore reported regardless of the network's score.
RULE_STRATUM = "rule"

# Random keys switch between digits, lowercase and uppercase at about 40% of positions.
CHAR_TRANSITION_PATTERN = r"[a-z](?=[A-Z])|[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"
MIN_RANDOM_TRANSITION_RATIO = 0.1

# Alphabets of common key formats: lowercase and uppercase hex, base36, base62, base64 and URL-safe base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)

# Components of synthetic credentials, and the placeholders used for them in documentation and code.
PASSWORD_SYMBOLS = "!@#$%^&*?+-_.~"
SETTING_NAMES = (
    "password",
    "passwd",
    "pwd",
    "pw",
    "pass",
    "passphrase",
    "db_pass",
    "db_password",
    "secret",
    "client_secret",
    "token",
    "auth",
    "key",
    "api_key",
    "credentials",
)
URL_SCHEMES = ("postgres", "mysql", "mongodb", "redis", "amqp", "ftp", "https", "ssh")
PLACEHOLDERS = (
    "null",
    "None",
    "nil",
    "true",
    "false",
    "str",
    "string",
    "...",
    "***",
    "********",
    "xxxx",
    "${{{upper}}}",
    "${upper}",
    "%{upper}%",
    "<{name}>",
    "{{{name}}}",
    "{{{{{name}}}}}",
    "[{upper}]",
    "self.{name}",
    "get_{name}()",
)


def bootstrap_findings(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Build findings from ``text``: a ``value``, its ``before`` and ``after`` context, ``is_secret`` and ``stratum``.

    A candidate in the corpus is labelled a secret if it matches a rule. Otherwise it is a non-secret,
    unless it looks random or appears in a credential context, in which case its label is null.
    Training on those labels alone would only reproduce the rules, so each text also provides context
    for synthetic examples: a random key (positive) and an identifier or number of similar length
    (negative), plus a password and a non-secret value in a config setting or URL.
    The stratum identifies these categories, since their sizes can differ widely. Null texts are skipped.
    """
    texts_df = docs.dropna(subset="text").select(
        F.make_valid_utf8("text").alias("text")
    )

    def label_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            findings = list(_label_with_rules(batch["text"]))
            for text in batch["text"].to_pylist():
                findings += _generate_synthetic_findings(
                    text, random.Random(f"{seed} {text}")
                )
            if findings:
                yield pa.record_batch(list(map(list, zip(*findings))), FINDING_COLUMNS)

    return map_batches(texts_df, label_batches, FINDING_SCHEMA)


def with_strata(findings: DataFrame) -> DataFrame:
    """Add a ``stratum`` column if it is missing, stratifying findings by whether they match a rule."""
    if "stratum" in findings.columns:
        return findings
    text_cols = FINDING_COLUMNS[:3]

    def stratify_batches(batches: Batches) -> Batches:
        for batch in batches:
            strata = [
                _assign_stratum(*finding, "labelled")
                for finding in zip(*(batch[c].to_pylist() for c in text_cols))
            ]
            yield batch.append_column("stratum", pa.array(strata, pa.string()))

    valid_df = findings.dropna(subset="value").select(
        *(F.make_valid_utf8(c).alias(c) for c in text_cols), "is_secret"
    )
    return map_batches(valid_df.fillna(""), stratify_batches, FINDING_SCHEMA)


def _assign_stratum(before: str, value: str, after: str, default: str) -> str:
    start, end = len(before), len(before + value)
    is_match = any(
        span.value_start <= start and end <= span.end
        for span in find_rule_matches(before + value + after)
    )
    return RULE_STRATUM if is_match else default


def _label_with_rules(texts: pa.Array) -> Iterator[Finding]:
    for _, text, spans in find_candidates(texts):
        credentials = (
            set(find_credential_values(text))
            if any(span.kind == CANDIDATE_KIND for span in spans)
            else ()
        )
        for kind, _, end, start in spans:
            before = text[max(0, start - CONTEXT) : start]
            after = text[end : end + CONTEXT]
            value = text[start:end]
            if kind == CANDIDATE_KIND:
                is_ambiguous = (start, end) in credentials or _looks_random(value)
                yield before, value, after, (
                    None if is_ambiguous else False
                ), "unconfirmed"
            else:
                yield before, value, after, True, RULE_STRATUM


def _looks_random(value: str) -> bool:
    return len(
        re.findall(CHAR_TRANSITION_PATTERN, value)
    ) >= MIN_RANDOM_TRANSITION_RATIO * len(value)


def _generate_synthetic_findings(text: str, rng: random.Random) -> list[Finding]:
    offset = text.rfind(" ", 0, rng.randint(0, len(text))) + 1
    quote = rng.choice(["", "", '"', "'"])
    before = text[max(0, offset - CONTEXT) : offset] + quote
    after = f"{quote} {text[offset : offset + CONTEXT]}"
    key = "".join(rng.choices(rng.choice(KEY_ALPHABETS), k=rng.randint(20, 48)))
    words = re.findall("[A-Za-z]{2,16}", text)
    return [
        (before, key, after, True, _assign_stratum(before, key, after, "planted key")),
        (before, _generate_non_secret(words, rng), after, False, "harmless string"),
        *_generate_synthetic_credentials(text, words or SETTING_NAMES, offset, rng),
    ]


def _generate_synthetic_credentials(
    text: str, words: Sequence[str], offset: int, rng: random.Random
) -> list[Finding]:
    """Generate a password and a non-secret value, both in the same setting or URL inserted at ``offset``."""
    name = rng.choice(SETTING_NAMES)
    non_secret = rng.choice(PLACEHOLDERS).format(name=name, upper=name.upper())
    if rng.random() < 0.25:
        prefix = f"{rng.choice(URL_SCHEMES)}://{rng.choice(words)}:"
        suffix = f"@{rng.choice(words)}"
    else:
        suffix = rng.choice(["", "", '"', "'"])
        apply_case = rng.choice([str.lower, str.title, str.upper])
        prefix = apply_case(name) + rng.choice(["=", " = ", ":", ": "]) + suffix
        word = apply_case(rng.choice(words))
        number = str(rng.randrange(10 ** rng.randint(1, 3)))
        non_secret = rng.choice(
            [non_secret, non_secret, word, word, word + rng.choice(".,;"), number]
        )
    before = text[max(0, offset - CONTEXT) : offset] + prefix
    after = f"{suffix} {text[offset : offset + CONTEXT]}"
    password = _generate_password(rng.choice(words), rng)
    return [
        (
            before,
            password,
            after,
            True,
            _assign_stratum(before, password, after, "planted password"),
        ),
        (
            before,
            non_secret,
            after,
            None if find_rule_matches(prefix + non_secret) else False,
            "harmless setting",
        ),
    ]


def _generate_password(word: str, rng: random.Random) -> str:
    """Generate a random alphanumeric string with optional symbols, or obfuscate ``word`` with digits and symbols."""
    if rng.random() < 0.6:
        alphabet = (
            string.digits + string.ascii_letters + rng.choice(["", PASSWORD_SYMBOLS])
        )
        return "".join(rng.choices(alphabet, k=rng.randint(6, 20)))
    word = rng.choice([str.lower, str.title])(word)
    if rng.random() < 0.5:
        word = word.translate(str.maketrans("aeios", "@310$"))
    suffix_parts = [
        str(rng.randrange(10 ** rng.randint(1, 4))),
        rng.choice(["", *PASSWORD_SYMBOLS]),
    ]
    return word + "".join(rng.sample(suffix_parts, 2))


def _generate_non_secret(words: Sequence[str], rng: random.Random) -> str:
    """Generate a long number, a repeated character, or an identifier or path built from ``words``."""
    length = rng.randint(16, 40)
    kind_draw = rng.random()
    if kind_draw < 0.05:
        return rng.choice("-_+/0x") * length
    if kind_draw < 0.25 or not words:
        words = [str(rng.randrange(10 ** rng.randint(2, 6))) for _ in range(length)]
    separator = rng.choice(["", "", "_", "-", "/"])
    apply_case = rng.choice([str.lower, str.title, str.upper])
    parts = []
    while len(separator.join(parts)) < length:
        parts.append(apply_case(rng.choice(words)))
    if rng.random() < 0.3:
        parts.insert(
            rng.randint(0, len(parts)), str(rng.randrange(10 ** rng.randint(1, 6)))
        )
    return separator.join(parts)
