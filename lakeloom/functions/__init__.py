"""Column expressions shared by the jobs. Everything here is JVM-side except the two
Unicode normalizers in ``text``, which are Arrow-batched pandas UDFs."""
