"""Default analysis thresholds. All are exclusive: a value equal to the threshold does not match."""

HIGH_RADIATION_MJ = 15.0
HOT_CELSIUS = 30.0
EXTREME_RAIN_MM = 50.0
EXTREME_GUST_KMH = 50.0
LOW_ET_MM = 1.5
