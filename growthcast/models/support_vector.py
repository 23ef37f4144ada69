"""Support vector regression trained on the full dataset.

The linear kernel is solved directly. Other kernels are approximated with a fixed number of landmark
rows (the Nyström method; Williams and Seeger, 2001), so training time is linear rather than
quadratic in the number of rows.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from growthcast.functions.sql import quoted
from growthcast.models.insensitive_loss import minimise
from growthcast.models.linear import LeastSquares, LinearModel
from growthcast.models.regressor import Regressor
from growthcast.operators.blocks import as_doubles, reduce_blocks, to_block
from growthcast.operators.columns import require_columns
from growthcast.reporting import report_values
from growthcast.stages import Stage, param

KERNELS = ("rbf", "linear", "poly", "sigmoid")

_POLY_DEGREE = 3
# Components of the landmark kernel matrix below this fraction of the largest eigenvalue are noise.
_EIGENVALUE_FLOOR = 1e-9


def _kernel_matrix(
    kernel: str,
    gamma: float,
    rows: np.ndarray,
    landmarks: np.ndarray,
    dot_products: np.ndarray,
) -> np.ndarray:
    """Compute the kernel matrix between rows and landmarks from their dot products."""
    if kernel == "rbf":
        sq_distances = (
            (rows**2).sum(axis=1)[:, None]
            + (landmarks**2).sum(axis=1)
            - 2 * dot_products
        )
        return np.exp(-np.clip(gamma * sq_distances, 0.0, 100.0))
    if kernel == "poly":
        return (gamma * dot_products) ** _POLY_DEGREE
    return np.tanh(gamma * dot_products)


def _make_standardiser(centre: Sequence[float], scale: Sequence[float]) -> Callable:
    """Return a function that centres and scales a block's columns. Columns with scale 0 become 0."""
    centre, scale = np.asarray(centre), np.asarray(scale)
    inv_scale = np.divide(1.0, scale, out=np.zeros_like(scale), where=scale > 0)
    return lambda block: (block - centre) * inv_scale


def _sample_landmarks(
    doubles_df: DataFrame, num_landmarks: int, seed: int
) -> np.ndarray:
    """Sample the distinct feature rows with the smallest hashes, independent of row order."""

    def take_bottom_k(block: np.ndarray) -> np.ndarray:
        return block[np.unique(block[:, 0], return_index=True)[1][:num_landmarks]]

    features = doubles_df.columns[:-1]
    hashed_df = doubles_df.selectExpr(
        f"double(xxhash64({seed}, {', '.join(features)}))", *features
    )
    return reduce_blocks(
        hashed_df, take_bottom_k, lambda a, b: take_bottom_k(np.vstack([a, b]))
    )[:, 1:]


class SupportVectorModel(Model, Stage):
    """A fitted support vector regression model. Weights and landmarks are in standardised units."""

    feature_cols = param("feature_cols", "the feature columns, in order")
    prediction_col = param("prediction_col", "the column to add")
    centre = param(
        "centre", "what is subtracted from each feature, then from the label"
    )
    scale = param("scale", "what each is then divided by")
    kernel = param("kernel", "the name of the kernel")
    gamma = param("gamma", "the kernel's coefficient")
    landmarks = param(
        "landmarks", "the rows that span the kernel; none for a linear one"
    )
    weights = param(
        "weights", "one weight per landmark, or per feature for a linear kernel"
    )
    intercept = param("intercept", "the constant term")
    objective = param(
        "objective", "the value of the training objective that was reached"
    )

    def standardised_line(self) -> LinearModel:
        """Return a linear-kernel fit as a `LinearModel` in standardised feature and label units."""
        if self.get("kernel") != "linear":
            raise ValueError("Only a linear kernel has a weight per feature")
        weights = dict(zip(self.get("feature_cols"), self.get("weights")))
        return LinearModel(weights, self.get("intercept"))

    def _line(self) -> LinearModel:
        """Return a linear-kernel fit as a `LinearModel` in the original units."""
        (*centre, label_centre), (*scale, label_scale) = self.get("centre"), self.get(
            "scale"
        )
        weights = [
            label_scale * w / s if s else 0.0
            for w, s in zip(self.get("weights"), scale)
        ]
        intercept = (
            label_centre + label_scale * self.get("intercept") - np.dot(weights, centre)
        )
        weights_by_feature = dict(zip(self.get("feature_cols"), weights))
        return LinearModel(
            weights_by_feature, float(intercept), self.get("prediction_col")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        kernel = self.get("kernel")
        gamma = self.get("gamma")
        intercept = self.get("intercept")
        if kernel == "linear":
            return self._line().transform(dataset)

        require_columns(dataset, self.get("feature_cols"))
        (*centre, label_centre), (*scale, label_scale) = self.get("centre"), self.get(
            "scale"
        )
        standardise = _make_standardiser(centre, scale)
        landmarks = np.array(self.get("landmarks"))
        weights = np.array(self.get("weights"))

        @arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            # Unlike BLAS, einsum gives identical results regardless of a row's position in the batch.
            rows = np.ascontiguousarray(standardise(to_block(features.flatten())))
            dot_products = np.einsum("ik,jk->ij", rows, landmarks)
            kernel_values = _kernel_matrix(kernel, gamma, rows, landmarks, dot_products)
            predictions = np.einsum("ij,j->i", kernel_values, weights) + intercept
            return pa.array(label_centre + label_scale * predictions, from_pandas=True)

        fields = (
            f"double({quoted(c)}) AS c{i}"
            for i, c in enumerate(self.get("feature_cols"))
        )
        features = expr(f"struct({', '.join(fields)})")
        return dataset.withColumn(self.get("prediction_col"), predict(features))


class SupportVectorRegressor(Regressor):
    """Support vector regression with epsilon-insensitive loss.

    Errors up to `epsilon` are ignored; any excess is penalised at `cost` per unit. The features and
    label are standardised first unless `standardise` is False. Without standardisation, counts near
    10^8 would give a nearly constant fit at typical `cost` values.
    """

    kernel = param("kernel", "rbf, linear, poly (cubic) or sigmoid")
    cost = param("cost", "the weight of the errors against that of the squared weights")
    epsilon = param("epsilon", "the largest error that is ignored")
    gamma = param(
        "gamma", "a number; auto for 1/features; scale for 1/(features * cell variance)"
    )
    standardise = param(
        "standardise", "whether to standardise the features and the label"
    )
    landmarks = param("landmarks", "the number of rows that span a non-linear kernel")
    tolerance = param(
        "tolerance", "how far above its minimum the objective may end, as a share"
    )
    max_scans = param(
        "max_scans", "the scans of the training rows after which the fit fails"
    )
    seed = param("seed", "chooses the landmarks")

    def __init__(
        self,
        kernel: str = "rbf",
        cost: float = 1000.0,
        epsilon: float = 0.1,
        gamma: float | str = "scale",
        standardise: bool = True,
        landmarks: int = 256,
        tolerance: float = 0.002,
        max_scans: int = 300,
        seed: int = 42,
        **columns,
    ) -> None:
        if kernel not in KERNELS:
            raise ValueError(
                f"Unknown kernel {kernel!r}; choose from {', '.join(KERNELS)}"
            )
        if isinstance(gamma, str) and gamma not in ("scale", "auto"):
            raise ValueError(f"gamma must be a number, scale or auto, not {gamma!r}")
        super().__init__(
            kernel=kernel,
            cost=cost,
            epsilon=epsilon,
            gamma=gamma,
            standardise=standardise,
            landmarks=landmarks,
            tolerance=tolerance,
            max_scans=max_scans,
            seed=seed,
            **columns,
        )

    def _gamma(self, means: np.ndarray, stddevs: np.ndarray) -> float:
        """Resolve the kernel coefficient, given the feature means and standard deviations."""
        if not isinstance(self.get("gamma"), str):
            return float(self.get("gamma"))
        total_variance = float(np.mean(stddevs**2) + np.var(means))
        use_variance = self.get("gamma") == "scale" and total_variance > 0
        return 1 / (len(means) * (total_variance if use_variance else 1.0))

    def _fit(self, dataset: DataFrame) -> SupportVectorModel:
        doubles_df = as_doubles(dataset, self.training_columns).persist()
        try:
            return self._fit_doubles(doubles_df)
        finally:
            doubles_df.unpersist()

    def _fit_doubles(self, doubles_df: DataFrame) -> SupportVectorModel:
        *features, label = doubles_df.columns
        summary = LeastSquares.of(doubles_df, features, label)
        centre, scale = summary.means, summary.deviations
        if not self.get("standardise"):
            centre = np.zeros_like(centre)
            scale = np.ones_like(scale)
        standardise = _make_standardiser(centre, scale)
        means = standardise(summary.means)
        stddevs = standardise(centre + summary.deviations)
        kernel = self.get("kernel")
        gamma = self._gamma(means[:-1], stddevs[:-1])

        landmarks, basis = np.empty((0, len(features))), np.eye(len(features))
        if kernel != "linear":
            raw_landmarks = _sample_landmarks(
                doubles_df, self.get("landmarks"), self.get("seed")
            )
            landmarks = _make_standardiser(centre[:-1], scale[:-1])(raw_landmarks)
            gram = _kernel_matrix(
                kernel, gamma, landmarks, landmarks, landmarks @ landmarks.T
            )
            # Use SVD because the sigmoid kernel can have negative eigenvalues.
            singular_vectors, singular_values, _ = np.linalg.svd(gram, hermitian=True)
            above_cutoff = singular_values > _EIGENVALUE_FLOOR * singular_values.max()
            basis = singular_vectors[:, above_cutoff] / np.sqrt(
                singular_values[above_cutoff]
            )

        def prepare(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            block = standardise(block)
            rows = block[:, :-1]
            if kernel != "linear":
                rows = (
                    _kernel_matrix(kernel, gamma, rows, landmarks, rows @ landmarks.T)
                    @ basis
                )
            return rows, block[:, -1]

        solver_params = (
            self.get(name) for name in ("cost", "epsilon", "tolerance", "max_scans")
        )
        solution = minimise(doubles_df, prepare, basis.shape[1], *solver_params)
        metrics = {
            name: getattr(solution, name) for name in ("objective", "gap", "scans")
        }
        report_values(doubles_df.sparkSession, "Support vector fit", **metrics)
        return SupportVectorModel(
            feature_cols=self.get("feature_cols"),
            prediction_col=self.get("prediction_col"),
            centre=centre.tolist(),
            scale=scale.tolist(),
            kernel=kernel,
            gamma=gamma,
            landmarks=landmarks.tolist(),
            weights=(basis @ solution.weights).tolist(),
            intercept=solution.intercept,
            objective=solution.objective,
        )
