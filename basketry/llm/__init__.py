"""Operations for preparing training text: language, duplicates, licences, benchmarks, formatting and packing."""
