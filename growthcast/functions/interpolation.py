"""Interpolate a time series between two adjacent points."""

from dataclasses import dataclass

# Methods that only need the two adjacent points.
LOCAL_METHODS = ("linear", "nearest", "nearest_up", "hold")
# Methods that also need the second derivatives of a spline fitted to the whole series.
SPLINE_METHODS = ("quadratic", "cubic")
# SciPy's names for the same methods.
_METHOD_ALIASES = {"slinear": "linear", "nearest-up": "nearest_up", "zero": "hold"}


def resolve_method(method: str) -> str:
    """Return the canonical name of an interpolation method, or raise ValueError if it is unknown."""
    name = _METHOD_ALIASES.get(method, method)
    supported = LOCAL_METHODS + SPLINE_METHODS
    if name not in supported:
        raise ValueError(
            f"Unknown method {method!r}; choose from {', '.join(supported)}"
        )
    return name


@dataclass(frozen=True)
class Segment:
    """SQL expressions for two adjacent points, (x0, y0) and (x1, y1).

    m0 and m1 are the spline's second derivatives at those points. Every method extends past both
    endpoints, so the first and last segments of a series also extrapolate. The defaults are the
    column names from `growthcast.operators.points.with_neighbours`.
    """

    x0: str = "prev_ts"
    y0: str = "prev_value"
    x1: str = "ts"
    y1: str = "value"
    m0: str = "prev_curvature"
    m1: str = "curvature"

    def value_at(self, x: str, method: str = "linear") -> str:
        interpolators = {
            "linear": self._linear,
            "nearest": self._nearest,
            "nearest_up": self._nearest_up,
            "hold": self._hold,
            "quadratic": self._quadratic,
            "cubic": self._cubic,
        }
        return interpolators[resolve_method(method)](
            f"double({x} - {self.x0})", f"double({self.x1} - ({x}))"
        )

    @property
    def _width(self) -> str:
        return f"double({self.x1} - {self.x0})"

    def _linear(self, dx0: str, dx1: str) -> str:
        interpolated = f"{self.y0} + ({self.y1} - {self.y0}) * {dx0} / {self._width}"
        return f"IF({dx1} = 0, {self.y1}, {interpolated})"

    def _nearest(self, dx0: str, dx1: str) -> str:
        return f"IF({dx0} <= {dx1}, {self.y0}, {self.y1})"

    def _nearest_up(self, dx0: str, dx1: str) -> str:
        return f"IF({dx0} < {dx1}, {self.y0}, {self.y1})"

    def _hold(self, dx0: str, dx1: str) -> str:
        return f"IF({dx1} > 0, {self.y0}, {self.y1})"

    def _quadratic(self, dx0: str, dx1: str) -> str:
        """Evaluate two parabolas joined at the midpoint, each as a correction to the linear value."""

        def correction(distance: str, m_near: str, m_far: str) -> str:
            slope = f"{self._width} * (3 * {m_near} + {m_far}) / 8"
            return f"{distance} * ({slope} - {m_near} * {distance} / 2)"

        left = correction(dx0, self.m0, self.m1)
        right = correction(dx1, self.m1, self.m0)
        return f"({self._linear(dx0, dx1)} - IF({dx0} <= {dx1}, {left}, {right}))"

    def _cubic(self, dx0: str, dx1: str) -> str:
        width = self._width
        curvature_term = (
            f"({self.m0} * ({width} + {dx1}) + {self.m1} * ({width} + {dx0}))"
        )
        return f"({self._linear(dx0, dx1)} - {dx0} * {dx1} * {curvature_term} / (6 * {width}))"
