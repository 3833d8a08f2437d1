from tests.conftest import folders, spark

__all__ = ["folders", "spark"]
