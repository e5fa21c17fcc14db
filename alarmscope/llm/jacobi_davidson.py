"""Largest eigenvalues and eigenvectors of a symmetric matrix that is only known by its products with vectors.

The Jacobi-Davidson method keeps a small orthonormal basis. In each round it takes the
best approximations that the basis allows (Rayleigh-Ritz), locks those whose residual is down to
rounding, and widens the basis by corrections to the others. A correction solves the
equation (I - QQ')(A - t)(I - QQ') x = -r, Q being all vectors locked or sought, by a few steps of
MINRES. All corrections of a round advance together, so one product with a block of vectors serves them all.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# A residual counts as zero below this many roundings of the largest eigenvalue.
ROUNDINGS = 16
# Steps of MINRES for one correction, and the share of the residual at which it stops early.
INNER_STEPS = 3
INNER_ACCURACY = 1e-3
# Vectors the basis starts with, beyond those sought, and how many times those sought it may hold.
SPARE = 4
BASIS = 14
MAX_ROUNDS = 200


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The directions that the columns of ``new`` add to the orthonormal ``basis``."""
    kept = []
    for column in new.T:
        size = np.linalg.norm(column)
        known = np.column_stack([basis, *kept])
        for _ in range(3):
            column = column - known @ (known.T @ column)
        left = np.linalg.norm(column)
        if size > 0 and left > 1e-10 * size:
            column = column / left
            column = column - known @ (known.T @ column)
            kept.append(column / np.linalg.norm(column))
    return np.column_stack(kept) if kept else np.empty((len(basis), 0))


def _corrections(product: Callable[[np.ndarray], np.ndarray], values: np.ndarray, residuals: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """Approximate solutions of the correction equation of each residual, orthogonal to ``sought``.

    MINRES written out: a Lanczos basis for each residual, and the combination of it with the smallest remainder.
    """
    outside = lambda x: x - sought @ (sought.T @ x)
    rest = outside(residuals)
    sizes = np.linalg.norm(rest, axis=0)
    sizes[sizes == 0] = 1
    spaces = [(rest / sizes)[:, [i]] for i in range(len(sizes))]
    images: list[list[np.ndarray]] = [[] for _ in sizes]
    found = np.zeros_like(rest)
    for _ in range(INNER_STEPS):
        last = np.column_stack([space[:, -1] for space in spaces])
        turned = outside(product(last) - last * values)
        remainders = []
        for i, space in enumerate(spaces):
            images[i].append(turned[:, i])
            image = np.column_stack(images[i])
            weights = np.linalg.lstsq(image, -rest[:, i], rcond=None)[0]
            found[:, i] = space[:, :len(weights)] @ weights
            remainders.append(np.linalg.norm(image @ weights + rest[:, i]) / sizes[i])
            onward = _orthonormal(turned[:, [i]], space)
            # A space that can't grow holds the solution; repeating its last vector changes nothing.
            spaces[i] = np.column_stack([space, onward if onward.size else space[:, -1:]])
        if max(remainders) < INNER_ACCURACY:
            break
    return found


def largest_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix, of ``size`` rows, with a block of columns. Eigenvectors are as exact as
    rounding and the distance between their eigenvalues allow.
    """
    count = min(count, size)
    locked = np.empty((size, 0))
    locked_values: list[float] = []
    start = np.random.default_rng(seed).normal(size=(size, min(size, count + SPARE)))
    basis = _orthonormal(start, locked)
    images = product(basis)
    best = np.inf
    for _ in range(MAX_ROUNDS):
        small = basis.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        vectors, mapped = basis @ turns, images @ turns
        scale = max([abs(v) for v in (*locked_values, *values)], default=0.0)
        wanted = min(count - len(locked_values), len(values))
        residuals = mapped[:, :wanted] - vectors[:, :wanted] * values[:wanted]
        norms = np.linalg.norm(residuals, axis=0)
        exact = norms <= ROUNDINGS * np.finfo(float).eps * scale * np.sqrt(size)
        whole = basis.shape[1] + len(locked_values) == size
        ready = wanted if exact.all() or whole else int(np.argmin(exact))
        locked = np.column_stack([locked, vectors[:, :ready]])
        locked_values += values[:ready].tolist()
        if len(locked_values) == count:
            break
        basis, images = vectors[:, ready:], mapped[:, ready:]
        values, residuals = values[ready:wanted], residuals[:, ready:]
        if basis.shape[1] > BASIS * count:
            basis, images = basis[:, :count + SPARE], images[:, :count + SPARE]
        sought = np.column_stack([locked, basis[:, :len(values)]])
        steps = _corrections(product, values, residuals, sought)
        new = _orthonormal(steps, np.column_stack([locked, basis]))
        if not new.size:
            new = _orthonormal(np.random.default_rng(seed + len(basis.T)).normal(size=(size, 1)), np.column_stack([locked, basis]))
        basis, images = np.column_stack([basis, new]), np.column_stack([images, product(new)])
    else:
        raise RuntimeError(f"residuals stay at {norms.max():.1e}, above rounding")
    order = np.argsort(locked_values)[::-1]
    return np.array(locked_values)[order], locked[:, order]
