"""Generate synthetic texts with labelled PII and hard negatives, for training when no hand-labelled corpus exists."""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from hazecast.llm import personal_candidates as candidates

N_EXAMPLES = 8_000
# Template placeholders: # is a digit, % a digit from 2 to 7, ^ a hexadecimal digit, ~ a word and ? a Luhn check digit.
PII_TEMPLATES = {
    "email": (
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~ at ~ dot net",
        "~#[at]~[dot]de",
        "~ @ ~.com",
        "~é@~ü.fr",
    ),
    "ip": (
        "2001:^^^:^^^^:^:^^^^:^^:^^^^:^^^^",
        "2a0^:^^^^::^^^^",
        "fe80::^^^^:^^^:^^^^:^^^^",
        "2001:db8::^^",
    ),
    "card": (
        "4##############?",
        "5### #### #### ###?",
        "4###-####-####-###?",
        "37## ###### ####?",
        "6###.####.####?",
    ),
    "phone": (
        *(
            "(%##) ###-####",
            "%##-###-####",
            "%##.###.####",
            "1-8##-###-####",
            "+1 (###) ###-####",
            "+## ## ########",
        ),
        *(
            "0## #### ####",
            "0# ## ## ## ##",
            "0###/#######",
            "0#### ######",
            "00 ## # ## ## ## ##",
        ),
    ),
    "ssn": ("%#%-%#-%###", "1#% %# ###%"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "GB00 WEST #### #### #### ##",
    ),
}
# These count as PII only when preceded by a context keyword for their type.
CONTEXT_DEPENDENT_TEMPLATES = {
    "email": ("~ at ~.com",),
    "card": ("4### #### #### ####", "5###############"),
    "phone": ("%#########", "%##-####", "%## ### ###"),
    "ssn": ("%#%%#%###",),
}
NON_PII_TEMPLATES = (
    *(
        template
        for templates in CONTEXT_DEPENDENT_TEMPLATES.values()
        for template in templates
    ),
    *("#" * length for length in (7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 16, 16, 18, 19)),
    *(
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/2#/20##",
        "20##-1#-0# 1#:3#:4#",
        "19##-20##",
        "978-#-###-#####-#",
        "#####-####",
    ),
    *(
        "# ### ###",
        "##.###.###",
        "#.########",
        "##.###### ##.######",
        "#.#.#####.####",
        "## ## ## ## ## ## ## ##",
    ),
    *(
        "### #### ## ##### ###",
        "19## 19## 20## 20##",
        "^^:^^:^^:^^:^^:^^",
        "1#:2#:3#",
        "^^^^^^^^-####-####-^^^^^^^^",
    ),
    *(
        "~@~.#",
        "~@#.#.##",
        "~ @ #.##",
        "~ at ~.~ dot ~",
        "XK## #### #### #### ##",
        "AB##########",
        "~_#########",
    ),
)
_PLACEHOLDER_ALPHABETS = {"#": string.digits, "%": "234567", "^": "0123456789abcdef"}
_SPAN_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]
)
_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))]
)


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


def _fill_template(template: str, rng: random.Random, kind: str | None = None) -> str:
    value = "".join(
        (
            _random_word(rng)
            if symbol == "~"
            else rng.choice(_PLACEHOLDER_ALPHABETS.get(symbol, symbol))
        )
        for symbol in template
    )
    if kind == "iban":
        return f"{value[:2]}{98 - candidates.iban_remainder(value):02d}{value[4:]}"
    if value.endswith("?"):
        digits = "".join(filter(str.isdigit, value))
        return value[:-1] + next(
            check_digit
            for check_digit in string.digits
            if candidates.passes_luhn(digits + check_digit)
        )
    return value


def _random_digit_template(rng: random.Random) -> str:
    """Return a template of 7 to 13 randomly grouped digits, so the model learns to rely on keywords for unseen formats."""
    template, separators = "#" * rng.randint(1, 5), rng.sample(
        " -./", rng.randint(1, 2)
    )
    n_digits = rng.randint(7, 13)
    while (n_remaining := n_digits - template.count("#")) > 0:
        template += rng.choice(separators) + "#" * min(n_remaining, rng.randint(2, 7))
    return template


def _sample_mention(rng: random.Random) -> tuple[str, str, str | None, int]:
    """Sample a context keyword (possibly empty), a template, its PII type (None if not PII) and how many values to list."""
    random_value = rng.random()
    n_values = rng.choice((1, 1, 2, 3))
    if random_value < 0.45:
        keyword = rng.choice(candidates.NON_PII_KEYWORDS) if rng.random() < 0.4 else ""
        if keyword and rng.random() < 0.35:
            return (
                keyword,
                rng.choice((*PII_TEMPLATES["phone"][1:3], _random_digit_template(rng))),
                None,
                1,
            )
        return keyword, rng.choice(NON_PII_TEMPLATES), None, n_values
    if random_value < 0.5:
        return (
            rng.choice(candidates.CONTEXT_KEYWORDS["phone"]),
            _random_digit_template(rng),
            "phone",
            1,
        )
    templates = CONTEXT_DEPENDENT_TEMPLATES if random_value < 0.6 else PII_TEMPLATES
    kind, template = rng.choice(
        [
            (kind, template)
            for kind, kind_templates in templates.items()
            for template in kind_templates
        ]
    )
    keyword = rng.choice(candidates.CONTEXT_KEYWORDS[kind])
    return (
        (keyword, template, kind, 1)
        if templates is CONTEXT_DEPENDENT_TEMPLATES
        else (keyword * (rng.random() < 0.4), template, kind, n_values)
    )


def _generate_example(doc_id: int, seed: int) -> dict:
    rng = random.Random(f"{seed}/{doc_id}")
    text, spans = "", []
    for _ in range(2):
        keyword, template, kind, n_values = _sample_mention(rng)
        text += "".join(
            f"{_random_word(rng)} " for _ in range(rng.choice((0, 3, 4, 5)))
        )
        text += keyword and keyword + rng.choice((" ", ": ", " is ", " no. "))
        separator = rng.choice(
            (", ", "; ", "\n", " or ") if " " in template else (" ", " ", ", ")
        )
        for index in range(n_values):
            text = text + separator * bool(index)
            value = _fill_template(template, rng, kind)
            if kind:
                spans.append(
                    {"start": len(text), "end": len(text) + len(value), "kind": kind}
                )
            text += value
        text += rng.choice((" ", " ", ". ", ", ", "\n"))
    return {"doc_id": doc_id, "text": text, "spans": spans}


def generate_labelled_examples(
    spark: SparkSession, n_examples: int = N_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate (doc_id, text, spans) rows, where `spans` lists all PII in the text. Deterministic for a given seed."""

    def generate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_generate_example(doc_id, seed) for doc_id in batch["id"].to_pylist()],
                _SCHEMA,
            )

    return spark.range(n_examples).mapInArrow(
        generate_partition, from_arrow_schema(_SCHEMA)
    )
