"""Confusion counts (tp, fp, fn, tn) for hard 0/1 predictions, with their expected ROC AUC and PR AUC."""

KNOWN_AUC_CASES = [
    ((9373, 11591, 338, 1242), (0.530987922181466, 0.44681538839256835)),
    ((8645, 9736, 1066, 3097), (0.5657792603177196, 0.46815104354234827)),
    ((8242, 10960, 1469, 1873), (0.49734004461180914, 0.42934195917233475)),
    ((8256, 9702, 1455, 3131), (0.5470751367685946, 0.45756822188679624)),
    ((8647, 10213, 1064, 2620), (0.547297338015263, 0.4569646467479975)),
    ((8448, 10223, 1263, 2610), (0.5366616048498882, 0.4510546850748334)),
    ((2529, 2400, 7182, 10433), (0.5367042380239719, 0.4826419377617308)),
    ((2304, 2765, 7407, 10068), (0.5108982886812823, 0.44546235801372613)),
    ((2130, 2213, 7581, 10620), (0.523446428239136, 0.46714682577554306)),
    ((1260, 2355, 8451, 10478), (0.47311925413562855, 0.38431931518687873)),
    ((2374, 3031, 7337, 9802), (0.5041385433559601, 0.43602502206337923)),
    ((2464, 2986, 7247, 9847), (0.5105257559458373, 0.4441427715032656)),
    ((2470, 2990, 7241, 9843), (0.5106788357617592, 0.4443192449973834)),
    ((2565, 3095, 7146, 9738), (0.5114791807237582, 0.4449301978821689)),
    ((4185, 3757, 5526, 9076), (0.5690968683249503, 0.4995777621958485)),
    ((4632, 4220, 5079, 8613), (0.5740725762023452, 0.49907847955450035)),
    ((866, 3815, 8845, 9018), (0.3959483864322575, 0.29692256855848626)),
    ((896, 4208, 8815, 8625), (0.38218094050290596, 0.2913794867369825)),
    ((364, 7852, 9347, 4981), (0.21281160904299293, 0.23028793752749646)),
    ((111, 4664, 2041, 5034), (0.28532801190756385, 0.09834069547533048)),
    ((205, 4280, 1947, 5418), (0.32696605707994825, 0.10718292947273989)),
    ((321, 4639, 1831, 5059), (0.3354087590205622, 0.11444301960900764)),
    ((303, 4567, 1849, 5131), (0.3349387084755144, 0.1135058072799634)),
    ((272, 4780, 1880, 4918), (0.31675446054488676, 0.10964745806941302)),
    ((315, 4918, 1837, 4780), (0.31963029781942554, 0.1120135364245506)),
    ((333, 5307, 1819, 4391), (0.3037567723694228, 0.11084044720381954)),
    ((328, 5250, 1824, 4448), (0.3055338125900331, 0.11084447109054697)),
    ((495, 5645, 1657, 4053), (0.3239699041154387, 0.11949697995306703)),
    ((483, 5621, 1669, 4077), (0.3224191685558131, 0.11886604882022461)),
    ((488, 5634, 1664, 4064), (0.32291063730612457, 0.11910526236524371)),
    ((555, 6078, 1597, 3620), (0.31558623400678176, 0.12000979872477228)),
    ((520, 6522, 1632, 3176), (0.2845629459490747, 0.11470359942698655)),
    ((292, 4742, 1860, 4956), (0.32336046753210906, 0.11141911534434885)),
    ((188, 3567, 1964, 6131), (0.3597763996869012, 0.11008941027249745)),
    ((565, 3531, 1587, 6167), (0.4492253892842658, 0.15403951001455632)),
    ((164, 2130, 1988, 7568), (0.42828763221788724, 0.12235137294460499)),
    ((106, 2882, 2046, 6816), (0.37604091519272365, 0.10494042409658713)),
    ((98, 2335, 2054, 7363), (0.40238387020356775, 0.1077235563663811)),
    ((0, 0, 223, 294), (0.5, 0.43133462282398455)),
    ((41, 0, 182, 294), (0.5919282511210763, 0.7679437250088905)),
    ((50, 0, 173, 294), (0.6121076233183856, 0.7794190353106487)),
]
