"""Declarative specification of the additive model: ``rating ~ mean + item + user + item_year + user_genre``.

Each bias is the regularized mean of the residuals after subtracting the global mean and some earlier biases::

    bias = sum(rating - mean - earlier biases) / (count + lam)

A *chain* is the ordered sequence of biases that a model sums.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple


@dataclass(frozen=True)
class Term:
    """A model effect and its grouping keys. ``parent`` is the coarser-grained term whose key this one extends."""

    name: str
    keys: tuple[str, ...]
    parent: Term | None = field(default=None, compare=False)


ITEM = Term("item", ("item_id",))
USER = Term("user", ("user_id",))
ITEM_YEAR = Term("item_year", ("item_id", "year_rated"), ITEM)
USER_GENRE = Term("user_genre", ("user_id", "genres"), USER)
TERMS = (ITEM, USER, ITEM_YEAR, USER_GENRE)

KEY_TYPES = {
    "user_id": "bigint",
    "item_id": "bigint",
    "year_rated": "int",
    "genres": "string",
    "rated_on": "date",
}


@dataclass(frozen=True)
class Bias:
    """An estimator for a term, fitted with shrinkage ``lam`` after subtracting the biases in ``against``."""

    term: Term
    lam: float = 0
    against: tuple[Bias, ...] = ()

    def __post_init__(self):
        if not self.lam >= 0:
            raise ValueError(
                f"the {self.term.name} shrinkage must be 0 or more, not {self.lam}"
            )
        if any(
            TERMS.index(other.term) >= TERMS.index(self.term) for other in self.against
        ):
            raise ValueError(
                f"the {self.term.name} bias can only be fitted against earlier terms"
            )

    def __str__(self) -> str:
        return f"{self.term.name}({', '.join([repr(float(self.lam)), *map(str, self.against)])})"


Chain = tuple[Bias, ...]


class Shrinkage(NamedTuple):
    """The regularization strength ``lam`` for each term. The defaults are those of the final model."""

    item: float = 2
    user: float = 5
    item_year: float = 40
    user_genre: float = 8

    def of(self, term: Term) -> float:
        return getattr(self, term.name)

    def changed(self, term: Term, lam: float) -> Shrinkage:
        return self._replace(**{term.name: lam})


def bias_chain(
    shrinkage: Shrinkage = Shrinkage(), shrunk_throughout: bool = False
) -> Chain:
    """Return the four biases of a full model, in fitting order.

    By default the user and item-year biases are fitted against the *unregularized* item bias, although predictions use
    the regularized one. This keeps the part of an item's effect removed by shrinkage from being attributed to the users
    who rated it. ``shrunk_throughout`` fits them against the regularized item bias instead.
    """
    item = Bias(ITEM, shrinkage.item)
    subtracted_item = item if shrunk_throughout else Bias(ITEM)
    user = Bias(USER, shrinkage.user, (subtracted_item,))
    item_year = Bias(ITEM_YEAR, shrinkage.item_year, (subtracted_item, user))
    user_genre = Bias(USER_GENRE, shrinkage.user_genre, (item, user, item_year))
    return item, user, item_year, user_genre


UNREGULARIZED_CHAIN = bias_chain(Shrinkage(0, 0, 0, 0))
FINAL_CHAIN = bias_chain()


def partly_shrunk_chain(
    n_regularized: int, shrinkage: Shrinkage = Shrinkage()
) -> Chain:
    """Return a full chain with only the first ``n_regularized`` biases regularized. The rest are not refitted."""
    return bias_chain(shrinkage)[:n_regularized] + UNREGULARIZED_CHAIN[n_regularized:]


def chain_prefixes(chain: Chain) -> list[Chain]:
    """Return every prefix of the chain, from the empty (mean-only) one to the full chain."""
    return [chain[:length] for length in range(len(chain) + 1)]
