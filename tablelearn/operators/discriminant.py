"""Linear discriminant analysis from one moments aggregate."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.linear import pinv_sym
from tablelearn.operators.moments import collect_moments
from tablelearn.operators.softmax import predicted_class


class LDA:
    """Class means, priors and the pooled covariance (divided by n); scores d_k are linear in x."""

    def __init__(self, classes, means, priors, S_pinv):
        self.classes = classes
        self.means = means
        self.priors = priors
        self.S_pinv = S_pinv

    @classmethod
    def fit(cls, train: DataFrame, features, label: str) -> "LDA":
        """Classes are those found in the data; without complete rows the model has none, and no scores."""
        return cls.of({key[0]: m for key, m in collect_moments(train, features, by=[label]).items()}, len(features))

    @classmethod
    def of(cls, moments: dict, size: int) -> "LDA":
        """The model of rows whose moments are known for every class; ``size`` is their number of features."""
        classes = sorted(moments)
        n = sum(m.n for m in moments.values())
        if not n:
            return cls([], {}, {}, np.zeros((size, size)))
        S = sum(m.C for m in moments.values()) / n
        return cls(classes, {c: moments[c].mean for c in classes}, {c: moments[c].n / n for c in classes}, pinv_sym(S))

    def coefficients(self) -> list[tuple]:
        """Class, constant and slopes of every score."""
        slopes = [self.S_pinv @ self.means[c] for c in self.classes]
        return [(c, math.log(self.priors[c]) - 0.5 * float(self.means[c] @ a), a.tolist()) for c, a in zip(self.classes, slopes)]

    def scores(self, features) -> list:
        return [sum((F.lit(a) * F.col(f) for a, f in zip(slopes, features)), F.lit(const)) for _, const, slopes in self.coefficients()]


def argmax_class(scores: list, classes) -> Column:
    """Class of the largest score; the first (smallest class) on ties."""
    idx = predicted_class(scores)
    return F.element_at(F.array(*[F.lit(c) for c in classes]), idx + 1)
