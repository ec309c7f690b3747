"""Convergence warnings for iterative operators.

Operators stop once they converge within a tolerance. The iteration limit is only a safeguard, so
reaching it is logged.
"""

import logging

log = logging.getLogger(__name__)


def warn_unconverged(algorithm_name: str, max_iterations: int) -> None:
    log.warning(
        "%s had not converged after its maximum of %d iterations",
        algorithm_name,
        max_iterations,
    )
