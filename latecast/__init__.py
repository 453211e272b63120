"""Late-delivery risk analytics for supply-chain orders, built on PySpark."""
