"""Examples of user-defined metrics and augmentation steps. No operator or job depends on them."""
