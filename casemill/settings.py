"""Study configuration for search, topic modeling and clustering topics into themes."""

import itertools
import math
from dataclasses import astuple, dataclass

RECORD_BASE_URL = "https://records.example/opinions/"

PASSES = 10
# Topics with mean cosine similarity above the threshold form a theme, described by TOP_TERMS terms.
SIMILARITY_THRESHOLD = 0.7
TOP_TERMS = 10

SYMMETRIC = "symmetric"
ASYMMETRIC = "asymmetric"

BATCH = "batch"
ONLINE = "online"


@dataclass(frozen=True)
class SearchSpec:
    """Search criteria: ``term`` or a two-word proximity match, plus a ``prefix`` match.

    Search terms are case-insensitive. Results are filtered by ``record_type`` unless it is empty.
    The defaults match opinions on copyright infringement.
    """

    term: str = "copyright"
    near_first: str = "copy"
    near_second: str = "right"
    slop: int = 2
    prefix: str = "infring"
    record_type: str = "o"

    def __post_init__(self) -> None:
        for field_name in ("term", "near_first", "near_second", "prefix"):
            object.__setattr__(self, field_name, getattr(self, field_name).lower())


@dataclass(frozen=True)
class ModelSpec:
    """Topic model hyperparameters: topic count, priors and random seed.

    ``alpha`` is the document-topic prior and ``beta`` is the topic-term prior. Each is a
    positive number or ``symmetric``; ``alpha`` may also be ``asymmetric``.
    """

    num_topics: int
    alpha: str | float
    beta: str | float
    seed: int = 42
    name: str | None = None

    def __post_init__(self) -> None:
        if self.num_topics < 1:
            raise ValueError(f"A model needs at least one topic, not {self.num_topics}")
        if not all(
            0 < prior < math.inf for prior in (*self.alpha_values, self.beta_value)
        ):
            raise ValueError(f"The priors of {self.label} must be positive")

    @property
    def label(self) -> str:
        """The saved model's identifier: ``name`` if set, otherwise built from its parameters."""
        return self.name or f"K{self.num_topics}_alpha{self.alpha}_beta{self.beta}"

    @property
    def alpha_values(self) -> list[float]:
        """The numeric value of ``alpha`` for each topic."""
        num_topics = self.num_topics
        if self.alpha == ASYMMETRIC:
            weights = [
                1 / (topic + math.sqrt(num_topics)) for topic in range(num_topics)
            ]
            total = sum(weights)
            return [weight / total for weight in weights]
        return [
            1 / num_topics if self.alpha == SYMMETRIC else float(self.alpha)
        ] * num_topics

    @property
    def beta_value(self) -> float:
        """The numeric value of ``beta``."""
        return 1 / self.num_topics if self.beta == SYMMETRIC else float(self.beta)


@dataclass(frozen=True)
class LearningConfig:
    """Training settings: update once per pass (``batch``) or per mini-batch (``online``).

    Online update ``t`` (0-based) uses a learning rate of ``(offset + t) ** -decay`` on a mini-batch
    of about ``batch_texts`` documents (Hoffman, Blei and Bach, 2010). Each update touches the whole
    model, so a large corpus is split into ``max_batches`` larger mini-batches instead.
    """

    method: str = BATCH
    batch_texts: int = 2000
    max_batches: int = 20
    decay: float = 0.5
    offset: float = 1.0

    def __post_init__(self) -> None:
        if self.method not in (BATCH, ONLINE):
            raise ValueError(f"The method is {BATCH} or {ONLINE}, not {self.method}")
        if (
            min(self.batch_texts, self.max_batches, self.offset) < 1
            or not 0 <= self.decay <= 1
        ):
            raise ValueError(
                "Sizes and the offset are at least 1, and the decay is from 0 to 1"
            )

    @property
    def label(self) -> str:
        """An identifier built from the settings that affect training, used to name its outputs."""
        return "_".join(map(str, astuple(self))) if self.method == ONLINE else BATCH

    def step(self, update_index: int) -> float:
        """Return the learning rate for an online update."""
        return (self.offset + update_index) ** -self.decay


@dataclass(frozen=True)
class ParameterGrid:
    """Topic counts and priors for a grid search."""

    topic_counts: tuple[int, ...] = (10, 20, 30, 40)
    alphas: tuple[str, ...] = (SYMMETRIC, ASYMMETRIC, "0.01", "0.1", "0.5")
    betas: tuple[str, ...] = (SYMMETRIC, "0.01", "0.1", "0.5")
    seed: int = 42

    @property
    def models(self) -> list[ModelSpec]:
        """One spec per distinct combination, with topic count varying slowest and beta fastest."""
        combinations = itertools.product(self.topic_counts, self.alphas, self.betas)
        return [
            ModelSpec(*params, seed=self.seed) for params in dict.fromkeys(combinations)
        ]


COPYRIGHT_SEARCH = SearchSpec()
FULL_GRID = ParameterGrid()
BATCH_LEARNING = LearningConfig()
ONLINE_LEARNING = LearningConfig(ONLINE)
QUICK_MODEL = ModelSpec(10, "0.1", "0.1")
DETAILED_MODEL = ModelSpec(40, "0.5", SYMMETRIC)
SAVED_MODEL = ModelSpec(30, "0.5", "0.01")
