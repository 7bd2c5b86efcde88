"""Detect secrets in text using only built-in Spark functions.

Regex rules match assignments, access keys and long hexadecimal strings. Any other long token is scored by two
character-level Markov models, one for random strings and one for ordinary identifiers, and is flagged if it is much
more likely under the first. Unlike an entropy threshold, this ignores `AbstractSingletonProxyFactoryBean` but flags
`xkqjzvwpmtrbnfgh`.
"""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions import draws
from hazecast.llm import spans
from hazecast.llm.frames import let

SECRET_TYPES = ("assign", "access", "hex", "random")
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_PATTERN = "[0-9a-f]{16,}"
# Matches tokens made of typical key characters. Matches without letters are treated as numbers and skipped.
CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{16,}={0,2}"
ALPHABET = string.ascii_letters + string.digits + "+/_-="
MIN_LOG_RATIO = 10.0
MAX_TRAINING_DOCUMENTS = 2_000
N_SYNTHETIC_SAMPLES = 20_000

# The alphabets that random keys are commonly drawn from.
KEY_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_lowercase,
    string.digits + "ABCDEF",
    string.digits + "abcdef",
)
# Words common in source code and paths, which a prose corpus may lack.
CODE_WORDS = """
abstract access account adapter add address api application array async attribute auth backup base bean block body box
buffer build button byte cache callback change channel check child class click client close code column com command
component config connection content context controller convert copy count create current cursor data database date
debug default delete device dialog directory display docs document element empty enable engine entry error event example
exception execute export factory field file filter find first flag folder format frame function get global graph group
handler hash header height helper home host html http image import include index info init input instance interface item
java job json key label layout length level lib library line link list load local lock log main manager map max message
method min model module name network next node null number object offset open option order output package page panel
parse path pixel plugin policy process project property provider proxy public query queue read record remove request
resource response result row schema search server service session set settings share singleton size socket sort source
src stack start state status stream string style system table task test text thread time type update url user usr util
valid value vector version view widget width window worker wrapper write xml zone
""".split()
_N_STATES = len(ALPHABET) + 1


def _choose_by_hash(options: Column, hash_value: Column) -> Column:
    return options[F.pmod(hash_value, F.size(options)).cast("int")]


def _synthetic_identifier(parts: Column, hash_value: Column) -> Column:
    """Join words using a common identifier naming style, occasionally adding a numeric suffix."""
    styles = [F.array_join(parts, separator) for separator in ("", "_", "-", "/")]
    styles += [
        F.upper(styles[0]),
        F.upper(styles[1]),
        *[F.array_join(F.transform(parts, F.initcap), "")] * 2,
    ]
    suffix = F.when(
        F.pmod(F.xxhash64(hash_value), 8) == 0,
        F.pmod(F.hash(hash_value), 2100).cast("string"),
    )
    return F.concat_ws("", _choose_by_hash(F.array(*styles), hash_value), suffix)


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> DataFrame:
    """Generate synthetic training rows (token, is_random) for a corpus without manual labels.

    Random tokens are drawn from `KEY_ALPHABETS`. Ordinary tokens are built from `CODE_WORDS` and from adjacent words
    in a sample of about `max_documents` documents, so that long words in the corpus's languages count as ordinary.
    """
    id_hash = F.xxhash64("id")
    code_words = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    sample_ids = docs.sparkSession.range(N_SYNTHETIC_SAMPLES)

    def sample_elements(options: Column, count: int) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.lit(count)),
            lambda i: _choose_by_hash(options, F.xxhash64("id", i)),
        )

    alphabet = F.split(_choose_by_hash(F.lit(list(KEY_ALPHABETS)), id_hash), "")
    random_tokens = sample_ids.select(
        F.array_join(let(alphabet, lambda chars: sample_elements(chars, 24)), "").alias(
            "token"
        )
    )
    code_parts = sample_ids.select(sample_elements(code_words, 3).alias("parts"))

    sample_fraction = max_documents / max(docs.count(), 1)
    sampled_docs = docs.where(
        draws.uniform(draws.seeded_hash(0, "identifiers", ["doc_id", "text"]))
        < sample_fraction
    )
    phrases = F.explode(
        F.regexp_extract_all("text", F.lit("[A-Za-z]+(?: [A-Za-z]+){0,2}"), 0)
    ).alias("phrase")
    prose_parts = sampled_docs.select(phrases).select(
        F.split(F.lower("phrase"), " ").alias("parts")
    )
    ordinary_tokens = (
        code_parts.union(prose_parts)
        .distinct()
        .select(
            _synthetic_identifier(F.col("parts"), F.xxhash64("parts")).alias("token")
        )
    )
    return random_tokens.withColumn("is_random", F.lit(True)).union(
        ordinary_tokens.withColumn("is_random", F.lit(False))
    )


def _transitions(token: Column) -> Column:
    """Encode a token as character transition ids. State 0 is both the start state and any character outside `ALPHABET`."""

    def encode_transitions(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _N_STATES
            + state,
        )

    return let(
        F.transform(
            F.split(token, ""), lambda character: F.instr(F.lit(ALPHABET), character)
        ),
        encode_transitions,
    )


def fit(samples: DataFrame, smoothing: float = 0.02) -> list[float]:
    """Fit both models on rows (token, is_random) and return each transition's log probability ratio, random to ordinary.

    Each model is interpolated with a uniform distribution of weight `smoothing`, which caps the influence of a single
    rare transition. Rows containing nulls are skipped. A state unseen in a class gets a uniform distribution.
    """
    transitions = samples.select(
        "is_random", F.explode(_transitions(F.col("token"))).alias("step")
    ).dropna()
    all_transitions = samples.sparkSession.range(_N_STATES**2).toDF("step")
    by_transition = transitions.unionByName(
        all_transitions, allowMissingColumns=True
    ).groupBy("step")
    counts = by_transition.agg(
        F.count_if("is_random").alias("n_random"),
        F.count_if(~F.col("is_random")).alias("n_ordinary"),
    )
    source_state_window = Window.partitionBy(F.floor(F.col("step") / _N_STATES))

    def smoothed_probability(count_col: str) -> Column:
        probability = (F.col(count_col) + 1 / _N_STATES) / (
            F.sum(count_col).over(source_state_window) + 1
        )
        return (1 - smoothing) * probability + smoothing / _N_STATES

    log_ratios = counts.select(
        "step",
        F.round(
            F.log(
                smoothed_probability("n_random") / smoothed_probability("n_ordinary")
            ),
            3,
        ),
    )
    return [ratio for _, ratio in sorted(log_ratios.collect())]


def log_likelihood_ratio(token: Column, log_ratios: Sequence[float]) -> Column:
    """Return a token's log-likelihood ratio, in nats, of the random model to the ordinary model."""
    lookup_table = F.from_json(F.lit(json.dumps(list(log_ratios))), "array<double>")
    return F.aggregate(
        _transitions(token),
        F.lit(0.0),
        lambda acc, transition: acc + lookup_table[transition],
    )


def find_secrets(
    text: Column, log_ratios: Sequence[float], min_log_ratio: float = MIN_LOG_RATIO
) -> Column:
    """Return the ordered spans of the secrets in a text. Rules match independently, so their spans may overlap."""

    def match_rule(
        kind: str, pattern: str, predicate=lambda match: F.lit(True)
    ) -> Column:
        return spans.find_match_spans(
            text,
            pattern,
            lambda match, *bounds: F.when(
                predicate(match), spans.span(*bounds, F.lit(kind))
            ),
        )

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def span_if_random(token: Column, *bounds: Column) -> Column:
        log_ratio = F.when(
            token.rlike("[A-Za-z]"), log_likelihood_ratio(token, log_ratios)
        )
        return let(
            log_ratio,
            lambda score: F.when(
                score >= min_log_ratio, spans.span(*bounds, F.lit("random"), score)
            ),
        )

    rule_spans = [
        match_rule("assign", ASSIGNMENT_PATTERN, has_long_value),
        match_rule("access", ACCESS_KEY_PATTERN),
        match_rule("hex", HEX_PATTERN),
    ]
    return spans.merged(
        F.concat(
            *rule_spans, spans.find_match_spans(text, CANDIDATE_PATTERN, span_if_random)
        )
    )


def scan(
    docs: DataFrame, log_ratios: Sequence[float], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add the `spans` of the secrets in each full text and a `redacted` copy of the text. Requires no shuffle.

    Each row is scanned independently, regardless of its id. Null or empty text has no spans and is left unchanged. A
    token scoring at least `min_log_ratio` is flagged unless it is contained in a rule match.
    Other columns are passed through unless they collide with an output column. Empty input gives an empty result.
    """
    docs_with_spans = docs.withColumn(
        "spans", find_secrets(F.col("text"), log_ratios, min_log_ratio)
    )
    return docs_with_spans.withColumn(
        "redacted", spans.redact(F.col("text"), F.col("spans"))
    )
