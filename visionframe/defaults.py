"""Settings for the leaf-disease task, used as default arguments by the operators."""

from fractions import Fraction

# Class names in label order. Manifest indicator columns and model logits use the same order.
CLASSES = ("healthy", "multiple_diseases", "rust", "scab")
LOGIT_COLUMNS = tuple(f"z{index}" for index in range(len(CLASSES)))

# Feature vector dimension of each backbone.
FEATURE_WIDTHS = {
    "densenet": 48,
    "efficientnet": 40,
    "resnet": 32,
    "vgg": 24,
    "squeezenet": 16,
    "alexnet": 16,
}
MAIN_MODEL = "densenet"
SECOND_MODEL = "resnet"

# Network input: side length of the square image and ImageNet normalization statistics in RGB order.
INPUT_SIZE = 224
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)

SEED = 23
VALID_FRACTION = Fraction(1, 5)
BATCH_SIZE = 16
# Each step is distributed across many tasks, so batches are larger than in single-machine training.
TRAINING_BATCH_SIZE = 128
EPOCHS = 30
FINAL_EPOCH = EPOCHS - 1
WARMUP_EPOCHS = 5
SAVE_EVERY = 10
LABEL_SMOOTHING = 0.1
TEST_VIEWS = 5


def short_name(class_name: str) -> str:
    """Return the class abbreviation used in metric column names, such as ``multi_auc``."""
    return {"multiple_diseases": "multi"}.get(class_name, class_name)
