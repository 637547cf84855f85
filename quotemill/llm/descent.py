"""L-BFGS optimiser for smooth convex objectives where each evaluation runs a Spark job."""

import math
import warnings
from collections import deque
from collections.abc import Callable, Sequence

Vector = list[float]

HISTORY_SIZE = 10
SUFFICIENT_DECREASE = 1e-4


def minimise(
    objective: Callable[[Vector], tuple[float, Vector]],
    initial_point: Vector,
    tolerance: float = 2e-3,
    max_evaluations: int = 100,
) -> Vector:
    """Minimise ``objective``, which returns its value and gradient, using L-BFGS.

    Stops when the gradient norm falls to ``tolerance`` times its initial value, and warns if
    ``max_evaluations`` is reached first.
    """
    point, (value, gradient) = initial_point, objective(initial_point)
    target_norm = tolerance * math.hypot(*gradient)
    history: deque[tuple[Vector, Vector]] = deque(maxlen=HISTORY_SIZE)
    step_size = 1.0
    for _ in range(max_evaluations):
        if math.hypot(*gradient) <= target_norm:
            return point
        step = [-step_size * x for x in _apply_inverse_hessian(gradient, history)]
        new_point = _add_scaled(point, 1, step)
        new_value, new_gradient = objective(new_point)
        if new_value > value + SUFFICIENT_DECREASE * math.sumprod(gradient, step):
            step_size /= 2
        else:
            history.append((step, _add_scaled(new_gradient, -1, gradient)))
            point, value, gradient, step_size = new_point, new_value, new_gradient, 1.0
    warnings.warn(
        f"The fit did not converge in {max_evaluations} evaluations", stacklevel=2
    )
    return point


def _apply_inverse_hessian(
    gradient: Vector, history: Sequence[tuple[Vector, Vector]]
) -> Vector:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        norm = math.hypot(*gradient)
        return [x / norm for x in gradient]
    vector, alphas = gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(math.sumprod(step, vector) / math.sumprod(step, grad_delta))
        vector = _add_scaled(vector, -alphas[-1], grad_delta)
    step, grad_delta = history[-1]
    scale = math.sumprod(step, grad_delta) / math.sumprod(grad_delta, grad_delta)
    vector = [scale * x for x in vector]
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        beta = math.sumprod(grad_delta, vector) / math.sumprod(step, grad_delta)
        vector = _add_scaled(vector, alpha - beta, step)
    return vector


def _add_scaled(vector: Vector, factor: float, other: Vector) -> Vector:
    return [x + factor * y for x, y in zip(vector, other)]
