-- One record per policy: re-delivered copies are identical, so distinct records suffice.
SELECT DISTINCT IDpol, ClaimNb, Exposure, VehPower, VehAge, DrivAge, BonusMalus, VehBrand, VehGas,
  Area, Density, Region
FROM policies
